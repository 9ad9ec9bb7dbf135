from siftmill.cli import discover_jobs, main
from siftmill.llm import jobs

main(jobs=discover_jobs(jobs))
