"""Command line: run one job and write its result.

    spark-submit --py-files equitylens.zip -m equitylens stock_rating \
        --root s3://bucket/raw --out s3://bucket/serving/stock_rating --date 2024-12-20

    spark-submit --py-files equitylens.zip -m equitylens publish_date_range \
        --root s3://bucket/raw --from 2024-12-02 --to 2024-12-20 --database serving

Jobs that publish their own tables (see ``equitylens.jobs``) write under
``--out`` themselves; for the others the returned frame is written there as
Parquet.  The session comes from ``spark-submit`` (or the local defaults).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from equitylens import jobs

PUBLISHING = {
    "conform_price_bars", "conform_daily_ratios", "conform_statements", "stock_ema",
    "stock_rsi", "industry_ema", "stock_growth", "composite_rating", "daily_refresh",
    "stock_overview_columns", "stock_rating_columns", "industry_overview_columns",
    "price_bars_upsert_stream", "stock_indicator_stream", "quote_feed_stream",
    "bars_stream_compaction",
}


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="equitylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet")
    parser.add_argument("--out", help="where the result is written")
    parser.add_argument("--date", type=dt.date.fromisoformat,
                        help="business date (default: the library's)")
    parser.add_argument("--from", dest="start", type=dt.date.fromisoformat,
                        help="first date of a range (default: the library's)")
    parser.add_argument("--to", dest="end", type=dt.date.fromisoformat,
                        help="last date of a range (default: the library's)")
    parser.add_argument("--database", help="catalog database that published tables lie in")
    args = parser.parse_args(argv)
    params = inspect.signature(getattr(jobs, args.job)).parameters
    if args.out is None and args.database is None:
        parser.error("name --out, or --database for a job that publishes to a catalog")

    spark = SparkSession.builder.appName(f"equitylens-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    given = {"as_of": args.date, "start": args.start, "end": args.end, "database": args.database}
    kwargs = {k: v for k, v in given.items() if v is not None and k in params}
    if args.job in PUBLISHING:
        kwargs["out"] = args.out
    result = fn(spark, args.root, **kwargs)
    if args.out is None or args.job in PUBLISHING:
        result.count()
    else:
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
