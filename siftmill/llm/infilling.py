"""Fill-in-the-middle examples (Bavarian et al., 2022): move a random span to the end of a text, marked by sentinels.

The corpus is encoded as compressed frames once. Each seed (for example, one per training epoch) then samples
different spans and reorders the frames, decompressing at most two per text. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    conv,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)

from siftmill.llm.frames import (
    FRAME_CHARS,
    encode_frames,
    framed_length,
    frames_between,
    single_frame,
    split_frames,
)
from siftmill.llm.rows import column, expand_row_struct, text_or_empty, to_row_struct


def _prevent_inlining(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so Spark cannot inline expressions into later lambdas and evaluate them per frame."""
    return df.select(inline(array(struct(*df.columns))))


@dataclass(frozen=True)
class Infilling:
    """Applies fill-in-the-middle to ``rate_pct`` percent of texts, suffix first in ``suffix_first_pct`` percent of those.

    Random values are derived from the SHA-256 of ``<seed>:<id>``, so examples are deterministic across runs and retries.
    """

    seed: int = 1
    rate_pct: int = 90
    suffix_first_pct: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    frame_chars: int = FRAME_CHARS

    def __post_init__(self) -> None:
        if any(sentinel in other for sentinel, other in permutations(self._marks, 2)):
            raise ValueError("no sentinel may be empty or part of another")

    @property
    def _marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def pack(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace ``text`` with ``frames`` and ``has_sentinel`` columns. The result is reusable across seeds and rates.

        Null text is treated as empty, and invalid UTF-8 bytes become the replacement character.
        """
        text_col = text_or_empty(text)
        has_prefix, has_suffix, has_middle = (
            text_col.contains(sentinel) for sentinel in self._marks
        )
        new_cols = {
            "frames": encode_frames(text_col, self.frame_chars),
            "has_sentinel": has_prefix | has_suffix | has_middle,
        }
        return docs.withColumns(new_cols).drop(*({text} - new_cols.keys()))

    def transform(self, packed: DataFrame, key: str = "doc_id") -> DataFrame:
        """Replace the columns from ``pack`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

        ``output`` is an array of frames, which ``frames.decode_frames`` converts to text. ``form`` is ``psm`` (prefix,
        suffix, middle, each preceded by its sentinel), ``spm``, or ``plain`` (unchanged text, with null prefix and
        middle lengths). Texts that are empty or contain a sentinel are always plain. Lengths are in code points, and
        any segment may be empty. Rows with the same id get the same random values; a null id hashes as an empty string.
        """
        digest = sha2(
            concat(lit(f"{self.seed}:"), coalesce(column(key).cast("string"), lit(""))),
            256,
        )
        draws_expr = array(
            *(
                conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
                for i in range(4)
            )
        )
        frames, n, form, cuts, draws = map(
            col, ("frames", "n", "form", "cuts", "draws")
        )
        passthrough = to_row_struct(packed.drop("frames", "has_sentinel"))
        df = _prevent_inlining(
            packed.select(
                passthrough, frames, "has_sentinel", draws_expr.alias("draws")
            )
        )
        df = df.withColumn("n", framed_length(frames))

        is_plain = (n == 0) | col("has_sentinel") | (draws[2] % 100 >= self.rate_pct)
        split_cols = {
            "form": when(is_plain, "plain")
            .when(draws[3] % 100 < self.suffix_first_pct, "spm")
            .otherwise("psm"),
            "cuts": when(
                ~is_plain, sort_array(array(draws[0] % (n + 1), draws[1] % (n + 1)))
            ),
        }
        df = _prevent_inlining(df.withColumns(split_cols))
        df = _prevent_inlining(
            df.withColumn("frames", split_frames(frames, cuts[0], cuts[1]))
        )

        spans = (lit(0), cuts[0]), (cuts[1], n), (cuts[0], cuts[1])
        prefix, suffix, middle = (
            array_prepend(frames_between(frames, *span), single_frame(sentinel))
            for sentinel, span in zip(self._marks, spans)
        )
        output = (
            when(form == "psm", concat(prefix, suffix, middle))
            .when(form == "spm", concat(suffix, prefix, middle))
            .otherwise(frames["data"])
        )
        lengths = {"prefix_chars": cuts[0], "middle_chars": cuts[1] - cuts[0]}
        df = _prevent_inlining(df.select("row", n, form, cuts, output.alias("output")))
        return expand_row_struct(
            df, {"n": n, "form": form, **lengths, "output": col("output")}
        )

    def restored(self, output: Column, form: Column) -> Column:
        """Reconstruct the frames of the original text using only the example's sentinels and form."""
        prefix_pos, suffix_pos, middle_pos = (
            array_position(output, single_frame(sentinel)) for sentinel in self._marks
        )

        def slice_between(sentinel_pos: Column, end_pos: Column) -> Column:
            return F.slice(output, sentinel_pos + 1, end_pos - sentinel_pos - 1)

        middle = slice_between(middle_pos, array_size(output) + 1)
        return (
            when(
                form == "psm",
                concat(
                    slice_between(prefix_pos, suffix_pos),
                    middle,
                    slice_between(suffix_pos, middle_pos),
                ),
            )
            .when(
                form == "spm",
                concat(
                    slice_between(prefix_pos, middle_pos),
                    middle,
                    slice_between(suffix_pos, prefix_pos),
                ),
            )
            .otherwise(output)
        )
