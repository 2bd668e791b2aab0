"""Write the monthly top-ten reports."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.arguments import Exchanges, parse_exchanges, parse_month
from barwright.functions.dates import in_month
from barwright.operators.monthly import REPORT_COLUMNS, TOP_N, build_all_reports
from barwright.schemas import NULL_MARKER
from barwright.session import materialize

_CSV_OPTIONS = {
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_monthly_reports(
    history: DataFrame, root: str, exchanges: Exchanges, month: str, count: int = TOP_N
) -> DataFrame:
    """Write a month's five reports as CSV to ``root/<exchange>/<month>/<report>``, and return all their rows.

    A rerun overwrites the existing reports, even if the new ones are empty.
    """
    exchanges = parse_exchanges(exchanges)
    month_bars = history.filter(
        F.col("xchange").isin(exchanges) & in_month(parse_month(month))
    )
    reports = materialize(build_all_reports(month_bars, count))

    @inheritable_thread_target(history.sparkSession)
    def write_report(report_key: tuple[str, str]) -> None:
        exchange, report_name = report_key
        # A report has at most ``count`` rows, so coalesce to one partition and write a single sorted file.
        report = reports.filter(
            (F.col("xchange") == exchange) & (F.col("report") == report_name)
        ).coalesce(1)
        sorted_report = report.sortWithinPartitions("position").select(
            "xchange", "month", "symbol", *REPORT_COLUMNS[report_name]
        )
        sorted_report.write.csv(
            f"{root}/{exchange}/{month}/{report_name}", mode="overwrite", **_CSV_OPTIONS
        )

    with ThreadPoolExecutor(len(REPORT_COLUMNS)) as pool:
        list(pool.map(write_report, product(exchanges, REPORT_COLUMNS)))
    return reports
