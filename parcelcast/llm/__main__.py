"""Run a built-in corpus job on a directory of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from parcelcast.llm import queries
from parcelcast.session import build_session

JOBS = (
    queries.html_extraction,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.language_model_scores,
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.benchmark_decontamination,
    queries.token_counts,
    queries.best_fit_packing,
    queries.exact_top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(prog="python -m parcelcast.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    options = parser.parse_args(argv)
    result = jobs[options.job](
        SparkSession.getActiveSession() or build_session(), options.data
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
