"""Restore words obfuscated by leetspeak, spacing or repetition using a noisy-channel decoder.

Each observed character has a few candidate decodings, weighted by the probability of that obfuscation. The candidates
form a lattice, and Viterbi decoding finds the most likely path under the channel and a character language model.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterator, Mapping
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from siftmill.llm.ragged import sizes_to_bounds, from_binary
from siftmill.llm.rows import text_or_empty
from siftmill.operators.joins import lookup_join, salted_join
from siftmill.session import materialize

NGRAM_ORDER = 5
# Maps digits and symbols to the letters they commonly replace.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "i", "$": "s", "*": "aeiou", "+": "t", "@": "a", "|": "il"},
}
# Channel log probabilities for a lookalike, an inserted repeat, a gap in a spelled-out word, and a literal digit.
_LOOKALIKE = -3.0
_REPEAT = -3.0
_GAP = -0.5
_DIGIT = -5.0
_SMOOTHING = 4.0
_TIE_TOLERANCE = 1e-9
_MAX_CACHE_SIZE = 100_000

_LETTER = r"[^\W\d_]"
_SIGN = r"(?:[^\W_]|[!$+@|])"
# Unicode noncharacter used as a placeholder for the separators in a spelled-out word.
_GAP_MARKER = "\ufdd0"
_GAP_TRANSLATION = str.maketrans(dict.fromkeys(" ._*-", _GAP_MARKER))
_SPELLED_OUT_PATTERN = re.compile(
    rf" [\"'(\[]?{_SIGN}(?:[ ._*-]{_SIGN}){{2,}}(?![^\W_])"
)
# A looser version of the pattern above, which Arrow can apply to whole batches as a prefilter.
_SPACE_PATTERN = r"[\x09-\x0d\x1c-\x1f\x85\pZ]"
_SPELLED_OUT_PREFILTER = rf"(^|{_SPACE_PATTERN})[\"'(\[]?\S(({_SPACE_PATTERN}+|[._*-])\S){{2}}([^a-zA-Z0-9]|$)"
_OBFUSCATION_PATTERN = re.compile(
    rf"{_GAP_MARKER}|[\d!$*+@|]{_LETTER}|({_LETTER})(?:[\d$+@]|\1)"
)
# Matches a character with more than one candidate decoding.
_AMBIGUOUS_CHAR_PATTERN = re.compile(
    rf"[{_GAP_MARKER}{re.escape(''.join(LOOKALIKES))}]|(?<=(.))\1"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
# Getters for the n-grams that differ between keeping and dropping the second character of a doubled letter.
_KEEPING, _DROPPING = (
    itemgetter(*(slice(i, i + NGRAM_ORDER) for i in range(n)))
    for n in (NGRAM_ORDER - 1, NGRAM_ORDER - 2)
)
_WORD_PATTERN = re.compile(r"[^\W_]+")
_PLAIN_PUNCTUATION = "".join(sorted(set(string.punctuation) - LOOKALIKES.keys()))


def character_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the corpus's character n-gram counts as ``(gram, n)``, padding each word with a space on both sides."""
    words = docs.select(
        explode(
            regexp_extract_all(lower(text_or_empty(text)), lit(r"[\p{L}\p{N}]+"), 0)
        ).alias("w")
    )
    counts = (
        words.groupBy("w")
        .count()
        .select(concat(lit(" "), "w", lit(" ")).alias("w"), "count")
    )
    # Skip words containing digits so that the model does not learn obfuscated spellings.
    word_ngrams = when(
        ~col("w").rlike(r"\p{N}"),
        regexp_extract_all("w", lit(f"(?=(.{{2,{NGRAM_ORDER}}}))."), 1),
    )
    longest = (
        counts.select(explode(word_ngrams).alias("gram"), "count")
        .groupBy("gram")
        .agg(F.sum("count").alias("n"))
    )
    prefixes = longest.withColumn("size", explode(sequence(lit(1), length("gram"))))
    return prefixes.groupBy(left("gram", "size").alias("gram")).agg(
        F.sum("n").alias("n")
    )


def collect_ngrams(ngrams: DataFrame) -> dict[str, int]:
    """Collect the output of ``character_ngrams`` to the driver as a dictionary."""
    table = ngrams.toArrow()
    return dict(zip(table["gram"].to_pylist(), table["n"].to_pylist()))


def count_character_ngrams(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Compute and collect ``character_ngrams`` for a corpus. The counts must fit in driver memory."""
    return collect_ngrams(character_ngrams(docs, text))


class _BoundedCache(dict):
    """A memoization cache that is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> object:
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self.compute(key)
        return result


class Deobfuscator:
    """Decodes texts using the language model from ``count_character_ngrams``."""

    def __init__(
        self, counts: Mapping[str, int], n_characters: int | None = None
    ) -> None:
        """If ``counts`` is a subset of the model, pass the full model's total unigram count as ``n_characters``."""
        self.counts = counts
        self.n_characters = n_characters or sum(
            count for gram, count in counts.items() if len(gram) == 1
        )
        self._steps = _BoundedCache(self._step)
        self._logs = _BoundedCache(
            lambda gram: self._step(gram[max(gram.rfind(" ", 0, -1), 0) :])[1]
        )
        self._restored = _BoundedCache(self.restore_chunk)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Decode each of the non-null ``texts`` to its most likely words, lowercased and space-separated.

        Texts are split into chunks on whitespace, keeping spelled-out words together. An alphabetic word with no
        doubled letter has only one lattice path, so only the other chunks are decoded, once per distinct chunk.
        """
        return _rewrite_chunks(texts, self._restored.__getitem__)

    def probability(self, gram: str) -> float:
        """Return the conditional probability of the last character of ``gram``, smoothed with lower-order n-grams."""
        if len(gram) == 1:
            return (self.counts.get(gram, 0) + 1) / (self.n_characters + 27)
        smoothed = self.counts.get(gram, 0) + _SMOOTHING * self.probability(gram[1:])
        return smoothed / (self.counts.get(gram[:-1], 0) + _SMOOTHING)

    def decode(self, chunk: str) -> str:
        """Return the best path through the lattice of ``chunk``.

        All paths are identical before the first ambiguous character and beyond the n-gram context of the last one,
        so only the segment in between is searched.
        """
        if not (ambiguous := list(_AMBIGUOUS_CHAR_PATTERN.finditer(chunk))):
            return chunk + " "
        start = max(ambiguous[0].start() - 1, 0)
        end = ambiguous[-1].end() + NGRAM_ORDER
        context = " "
        for char in chunk[max(start + 1 - NGRAM_ORDER, 0) : start]:
            context = (context + char)[1 - NGRAM_ORDER :] if char.isalpha() else " "
        return (
            f"{chunk[:start]}{self._viterbi(context, chunk[start:end])}{chunk[end:]} "
        )

    def _viterbi(self, initial_context: str, segment: str) -> str:
        """Run Viterbi decoding on ``segment``, using language model contexts as states.

        Scores never increase along a path, so partial paths that score below the complete literal path are pruned.
        """
        lattice = list(build_lattice(segment))
        transitions = self._steps
        context = initial_context
        literal_score = 0.0
        for (char, channel_score), *_ in lattice:
            context, lm_score = transitions[context + (char or " ")]
            literal_score = literal_score + channel_score + lm_score
        states = {initial_context: (0.0, None)}
        for arcs in lattice:
            next_states = {}
            for context, (score, path) in states.items():
                for candidate, channel_score in arcs:
                    if (total := score + channel_score) < literal_score:
                        continue
                    next_context, lm_score = (
                        transitions[context + candidate]
                        if candidate
                        else (context, 0.0)
                    )
                    if (total := total + lm_score) >= literal_score and (
                        next_context not in next_states
                        or total > next_states[next_context][0]
                    ):
                        next_states[next_context] = total, (path, candidate)
            states = next_states
        decoded_chars, (path, _) = [], states[" "][1]
        while path:
            path, candidate = path
            decoded_chars.append(candidate)
        return "".join(reversed(decoded_chars))

    def advance(self, context: str, char: str) -> tuple[str, float]:
        """Return the next context and the log probability of ``char``. Any non-letter character ends the word."""
        return self._steps[context + char] if char else (context, 0.0)

    def _step(self, gram: str) -> tuple[str, float]:
        if not gram[-1].isalpha():
            return " ", (
                0.0 if gram[:-1] == " " else math.log(self.probability(gram[:-1] + " "))
            )
        # Back off from an unseen context to its longest known suffix, which gives identical predictions.
        context = gram[1 - NGRAM_ORDER :]
        while context and not self.counts.get(context):
            context = context[1:]
        return context, math.log(self.probability(gram))

    def reads_literally(self, word: str) -> bool:
        """Return whether an alphabetic word is guaranteed to decode to itself, which is true of nearly all words.

        The two paths that diverge at a doubled letter soon converge to the same state. Doubled letters outside each
        other's n-gram context can therefore be checked independently by comparing a few n-grams.
        """
        padding = " " * (NGRAM_ORDER - 1)
        log_prob = self._logs.__getitem__
        context_end = 0
        padded = padding + word + padding
        for match in _REPEATED_CHAR_PATTERN.finditer(word):
            if (repeat_pos := match.end()) < context_end:
                return False
            context_end = repeat_pos + NGRAM_ORDER - 1
            window = padded[repeat_pos : repeat_pos + 2 * (NGRAM_ORDER - 1)]
            drop_score = _REPEAT + sum(
                map(
                    log_prob,
                    _DROPPING(window[: NGRAM_ORDER - 1] + window[NGRAM_ORDER:]),
                )
            )
            if drop_score + _TIE_TOLERANCE > sum(map(log_prob, _KEEPING(window))):
                return False
        return True

    def restore_chunk(self, chunk: str) -> str:
        """Decode one lowercase chunk to its most likely words."""
        if chunk.isalpha() and self.reads_literally(chunk):
            return chunk
        return " ".join(
            _WORD_PATTERN.findall(
                self.decode(chunk) if _OBFUSCATION_PATTERN.search(chunk) else chunk
            )
        )


def restore_by_join(df: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Rewrite the non-null ``text`` column like ``Deobfuscator.restore``, for models too large to broadcast.

    Each distinct obfuscated chunk is joined to the ``character_ngrams`` needed to score its lattice, then decoded.
    """
    n_characters = ngrams.filter(length("gram") == 1).agg(F.sum("n")).first()[0]

    @arrow_udf("array<string>")
    def find_obfuscated_chunks(texts: pa.Array) -> pa.Array:
        chunks = _rewrite_chunks(texts, str).to_pylist()
        return pa.array(
            [
                list(filter(_OBFUSCATION_PATTERN.search, set(c.split(" "))))
                for c in chunks
            ],
            pa.list_(pa.string()),
        )

    @arrow_udf("array<string>")
    def get_required_ngrams(chunks: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_lattice_ngrams, chunks.to_pylist()), pa.list_(pa.string())
        )

    @arrow_udf("string")
    def decode_chunks(chunks: pa.Array, counts: pa.Array) -> pa.Array:
        decoder = Deobfuscator(
            dict(zip(*(field.to_pylist() for field in counts.flatten().flatten()))),
            n_characters,
        )
        return pa.array(map(decoder.restore_chunk, chunks.to_pylist()), pa.string())

    @arrow_udf("string")
    def apply_replacements(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        words_by_chunk = {
            entry["chunk"]: entry["words"]
            for entry in replacements.flatten().to_pylist()
        }
        return _rewrite_chunks(
            texts,
            lambda chunk: " ".join(
                _WORD_PATTERN.findall(words_by_chunk.get(chunk, chunk))
            ),
        )

    keyed = df.withColumn("digest", sha2("text", 256))
    text_chunks = materialize(
        keyed.select(
            "digest", explode(find_obfuscated_chunks("text")).alias("chunk")
        ).distinct()
    )
    chunk_ngrams = (
        text_chunks.select("chunk")
        .distinct()
        .withColumn("gram", explode(get_required_ngrams("chunk")))
    )
    counts = collect_list(struct("gram", coalesce("n", lit(0)))).alias("counts")
    models = (
        salted_join(chunk_ngrams, ngrams, "gram", ["chunk"])
        .groupBy("chunk")
        .agg(counts)
    )
    decoded = materialize(
        models.select("chunk", decode_chunks("chunk", "counts").alias("words"))
    )
    replacements = collect_list(struct("chunk", "words")).alias("readings")
    by_text = materialize(
        lookup_join(text_chunks, decoded, "chunk", ["digest"])
        .groupBy("digest")
        .agg(replacements)
    )
    # Rows with the same text may be identical in every column, so salt the join with the source partition ID.
    joined = lookup_join(
        keyed.withColumn("origin", spark_partition_id()), by_text, "digest", ["origin"]
    )
    return joined.withColumn("text", apply_replacements("text", "readings")).select(
        *df.columns
    )


def _get_lattice_ngrams(chunk: str) -> list[str]:
    """Return every n-gram whose count is needed to score any path through the lattice of ``chunk``."""
    grams, contexts = set(), {" "}
    for arcs in build_lattice(chunk):
        transitions = {
            context + (char if char.isalpha() else " ")
            for context in contexts
            for char, _ in arcs
            if char
        }
        epsilon_contexts = contexts if any(not char for char, _ in arcs) else set()
        contexts = epsilon_contexts | {
            " " if gram[-1] == " " else gram[1 - NGRAM_ORDER :] for gram in transitions
        }
        grams |= transitions
    return list(
        {
            gram[start:end]
            for gram in grams
            for end in (len(gram) - 1, len(gram))
            for start in range(end)
        }
    )


def _rewrite_chunks(texts: pa.Array, rewrite: Callable[[str], str]) -> pa.Array:
    """Split each text into lowercase chunks, apply ``rewrite`` to all but plain words, and rejoin with spaces."""
    marked = _rewrite_selected(
        texts, pc.match_substring_regex(texts, _SPELLED_OUT_PREFILTER), _mark_gaps
    )
    chunk_lists = pc.utf8_split_whitespace(marked)
    encoded = chunk_lists.flatten().dictionary_encode()
    chunks = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PLAIN_PUNCTUATION)
    restored = _rewrite_selected(
        chunks,
        pc.or_(pc.invert(pc.utf8_is_alpha(chunks)), _has_repeated_char(chunks)),
        rewrite,
    )
    has_words = (pc.binary_length(restored).to_numpy() > 0)[encoded.indices.to_numpy()]
    offsets = pa.array(
        sizes_to_bounds(has_words)[chunk_lists.offsets.to_numpy()], pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, restored.take(encoded.indices.filter(has_words))
        ),
        " ",
    )


def _has_repeated_char(chunks: pa.Array) -> pa.Array:
    """Return whether each chunk contains two identical consecutive characters, in any Unicode script."""
    chars = np.frombuffer(
        from_binary(chunks)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    chunk_ids = np.repeat(np.arange(len(chunks)), pc.utf8_length(chunks).to_numpy())
    ids_with_repeats = chunk_ids[1:][
        (chars[1:] == chars[:-1]) & (chunk_ids[1:] == chunk_ids[:-1])
    ]
    return pa.array(np.bincount(ids_with_repeats, minlength=len(chunks)) > 0)


def _rewrite_selected(
    values: pa.Array, mask: pa.Array, rewrite: Callable[[str], str]
) -> pa.Array:
    """Apply ``rewrite`` to the ``values`` selected by ``mask``, leaving the rest unchanged."""
    replacements = map(rewrite, values.filter(mask).to_numpy(zero_copy_only=False))
    return pc.replace_with_mask(values, mask, pa.array(replacements, values.type))


def _mark_gaps(text: str) -> str:
    return _SPELLED_OUT_PATTERN.sub(
        lambda match: " " + match[0][1:].translate(_GAP_TRANSLATION),
        " " + " ".join(text.split()),
    )


def build_lattice(chunk: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel log probabilities for each character and the end of the chunk."""
    prev_prev_char = prev_char = ""
    for char in chunk + " ":
        if char == _GAP_MARKER:
            yield [("", _GAP), (" ", 0.0)]
            continue
        arcs = [(char, _DIGIT if char.isdigit() else 0.0)]
        arcs += [(letter, _LOOKALIKE) for letter in LOOKALIKES.get(char, "")]
        if char == prev_char:
            # Further repeats are likely once a character has been repeated, so they get a smaller penalty.
            arcs.append(("", _REPEAT if char != prev_prev_char else _REPEAT / 6))
        prev_prev_char, prev_char = prev_char, char
        yield arcs
