"""``python -m storylink.llm PLAN CORPUS_DIR OUTPUT``: write a plan's result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from storylink.llm import plans
from storylink.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    plan_names = [
        name
        for name, function in inspect.getmembers(plans, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "corpus_dir"]
    ]
    parser = argparse.ArgumentParser(
        "storylink.llm", description="Prepare training data."
    )
    parser.add_argument("plan", choices=plan_names)
    parser.add_argument("corpus_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    getattr(plans, options.plan)(spark, options.corpus_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
