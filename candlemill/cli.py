"""Command-line interface: ingest landed klines, build features, compare models or run a query."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.prices import COMMISSION_TOLERANCE
from candlemill.functions.times import FREQUENCIES, HOLDOUT_DAYS
from candlemill.models.candidates import DEFAULT_SEED, STANDARD_GRIDS
from candlemill.operators import indicators
from candlemill.operators.calculation import Calculation
from candlemill.operators.folds import N_FOLDS
from candlemill.plans import features, ingest, research
from candlemill.queries.catalog import named_queries
from candlemill.schemas import MODEL_INPUTS
from candlemill.settings import IngestSettings
from candlemill.sources.klines import LANDED_FORMATS
from candlemill.sources.tables import save_table

_GRIDS = {grid[0].family: grid for grid in STANDARD_GRIDS}
_INDICATORS = {
    "sma": indicators.sma,
    "ema": indicators.ema,
    "rsi": indicators.rsi,
    "volatility": indicators.rolling_volatility,
    "atr": indicators.atr_proxy,
}
_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit`` and print a summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "tickers" in args:
        try:
            args.settings = _build_ingest_settings(args)
        except ValueError as exc:
            parser.error(str(exc))
    spark = SparkSession.builder.appName(f"candlemill {args.command}").getOrCreate()
    args.run(spark, args).show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_ingest(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Store training and holdout bars from landed klines, and report each pair's volatility."""
    options = {"strict": given.strict, "refresh": given.refresh}
    result = ingest.ingest_bars(
        spark, given.settings, given.landing, given.output, **options
    )
    return result.volatility.orderBy("symbol")


def _run_features(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Ingest landed klines, then write the standardised, labelled feature table."""
    features_df = features.features_from_klines(
        spark, given.settings, given.landing, given.output, given.commission_tol
    )
    return _row_counts(features_df)


def _run_features_from_files(
    spark: SparkSession, given: argparse.Namespace
) -> DataFrame:
    """Write the feature table from a folder of SYMBOL.csv and SYMBOL_TESTING.csv files."""
    features_df = features.features_from_files(
        spark,
        given.folder,
        given.output,
        given.commission_tol,
        given.pairs,
        _build_extra_indicators(given),
    )
    return _row_counts(features_df)


def _run_study(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Validate the classifier families on the selected pairs' bar files, indicators and inputs."""
    scores_df = research.study_from_files(
        spark,
        given.folder,
        given.pairs,
        given.output,
        _build_extra_indicators(given),
        **_get_model_options(given),
    )
    return scores_df.orderBy("symbol", "family", "fold")


def _run_compare(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Tune and compare the classifier families for one pair in a saved feature table."""
    features_df = features.read_features(spark, given.features)
    grids = [_GRIDS[family] for family in given.families]
    result_df = research.compare_models(
        features_df, given.pair, given.output, grids, **_get_model_options(given)
    )
    return result_df.orderBy("family")


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder, and write its result as a table of that name."""
    return save_table(
        named_queries()[given.name](spark, given.data), given.output, given.name
    )


def _row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("symbol", "split").count().orderBy("symbol", "split")


def _parse_indicator(name: str) -> tuple[str, int]:
    kind, _, length = name.rpartition("_")
    if kind not in _INDICATORS or not length.isdecimal():
        raise argparse.ArgumentTypeError(
            f"expected {'|'.join(_INDICATORS)}_LENGTH, as in sma_50"
        )
    return kind, int(length)


def _build_extra_indicators(given: argparse.Namespace) -> list[Calculation]:
    return [_INDICATORS[kind](length) for kind, length in given.add]


def _get_model_options(given: argparse.Namespace) -> dict:
    return {
        name: getattr(given, name) for name in ("inputs", "n_folds", "max_iter", "seed")
    }


def _build_ingest_settings(given: argparse.Namespace) -> IngestSettings:
    names = (
        "frequency",
        "start_date",
        "end_date",
        "as_of",
        "holdout_days",
        "landed_format",
    )
    options = {name: getattr(given, name) for name in names}
    return IngestSettings.for_tickers(given.tickers, given.base_currency, **options)


def _build_parser() -> argparse.ArgumentParser:
    kline_args = argparse.ArgumentParser(add_help=False)
    kline_args.add_argument(
        "--landing", required=True, help="the files of landed kline lines"
    )
    kline_args.add_argument(
        "--landed-format", default="parquet", choices=LANDED_FORMATS
    )
    kline_args.add_argument("--tickers", required=True, nargs="+")
    kline_args.add_argument("--base-currency", required=True)
    kline_args.add_argument("--frequency", default="Minutely", choices=FREQUENCIES)
    kline_args.add_argument(
        "--start-date", required=True, help="first day of training, YYYY-MM-DD"
    )
    kline_args.add_argument(
        "--end-date", required=True, help="the day whose midnight ends training"
    )
    kline_args.add_argument(
        "--as-of", required=True, help="the day whose midnight ends the holdout"
    )
    kline_args.add_argument("--holdout-days", type=int, default=HOLDOUT_DAYS)
    label_args = argparse.ArgumentParser(add_help=False)
    label_args.add_argument(
        "--commission-tol", type=float, default=COMMISSION_TOLERANCE
    )
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument("--folder", required=True, help="the folder of bar files")
    file_args.add_argument(
        "--add", nargs="+", type=_parse_indicator, default=[], help="such as sma_50"
    )
    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument(
        "--inputs", nargs="+", default=MODEL_INPUTS, help="what models learn from"
    )
    model_args.add_argument("--folds", dest="n_folds", type=int, default=N_FOLDS)
    model_args.add_argument(
        "--max-iter", type=int, help="the most steps of a logistic fit"
    )
    model_args.add_argument("--seed", type=int, default=DEFAULT_SEED)

    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, run, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        subparser.set_defaults(run=run)
        return subparser

    ingest_parser = add_command("ingest", _run_ingest, kline_args)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed number"
    )
    ingest_parser.add_argument(
        "--refresh", action="store_true", help="replace series already stored"
    )
    add_command("features", _run_features, kline_args, label_args)
    from_files_parser = add_command(
        "features-from-files", _run_features_from_files, file_args, label_args
    )
    from_files_parser.add_argument(
        "--pairs", nargs="+", help="by default all in the folder"
    )
    add_command("study", _run_study, file_args, model_args).add_argument(
        "--pairs", required=True, nargs="+"
    )
    compare_parser = add_command("compare", _run_compare, model_args)
    compare_parser.add_argument(
        "--features", required=True, help="the output folder of a feature job"
    )
    compare_parser.add_argument("--pair", required=True)
    compare_parser.add_argument(
        "--families", nargs="+", choices=list(_GRIDS), default=list(_GRIDS)
    )
    query_parser = add_command("query", _run_query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {q.__doc__}" for name, q in named_queries().items()
    )
    query_parser.add_argument(
        "name", metavar="name", choices=named_queries(), help="see below"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    return parser
