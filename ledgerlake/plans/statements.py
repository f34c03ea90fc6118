"""Statement jobs: staging, row-level facts, share-of-total metrics and marts.

Each job takes the Spark session and the folder holding the delivered tables,
writes the tables it produces below a fresh run folder (see
``ledgerlake.tables.run_folder``) and returns the written result read back,
so that callers see exactly what was stored and the plan's lineage ends at
the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import staging, statements as st
from ledgerlake.schemas import AMOUNT, FACT_COLUMNS, FACT_SCHEMA, MART_SCHEMA, struct_of
from ledgerlake.tables import read_back, read_table, run_folder, write_partitioned
from pyspark.sql import types as T

FACT_TABLES = {"BS": "fact_balance_sheet", "IS": "fact_income_statement", "CF": "fact_cash_flow"}
MART_TABLES = {"BS": "balance_sheet_mart", "IS": "income_statement_mart", "CF": "cash_flow_mart"}

METRICS_SCHEMA = struct_of(FACT_COLUMNS + [("total_value", AMOUNT), ("percentage_of_total", T.DoubleType())])


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stage_num(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged numbers: missing value -> -1, missing footnote -> 'nan'."""
    (num,) = _inputs(spark, data_dir, "fs_num")
    return staging.stage_num(num)


def stage_pre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged presentation lines: the columns the facts need."""
    (pre,) = _inputs(spark, data_dir, "fs_pre")
    return staging.stage_pre(pre)


def write_fact(spark: SparkSession, facts: DataFrame, path: str, by_statement: bool = False) -> DataFrame:
    """Store a fact table partitioned by period (and statement) and read it back."""
    cols = ["stmt", "year", "quarter"] if by_statement else ["year", "quarter"]
    write_partitioned(facts, path, cols)
    return read_back(spark, path, FACT_SCHEMA)


def _fact_job(spark: SparkSession, data_dir: str, stmt: str, output_dir: str | None) -> DataFrame:
    num, pre = _inputs(spark, data_dir, "fs_num", "fs_pre")
    facts = st.statement_facts(num, pre, stmts=(stmt,))
    return write_fact(spark, facts, f"{run_folder(spark, FACT_TABLES[stmt], output_dir)}/{FACT_TABLES[stmt]}")


def fact_balance_sheet(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Row-level balance-sheet fact (stmt exactly 'BS'), written as a table."""
    return _fact_job(spark, data_dir, "BS", output_dir)


def fact_income_statement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Row-level income-statement fact (stmt exactly 'IS'), written as a table."""
    return _fact_job(spark, data_dir, "IS", output_dir)


def fact_cash_flow(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Row-level cash-flow fact (stmt exactly 'CF'), written as a table."""
    return _fact_job(spark, data_dir, "CF", output_dir)


def all_statement_facts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The three row-level facts from one join, written partitioned by statement and period."""
    num, pre = _inputs(spark, data_dir, "fs_num", "fs_pre")
    facts = st.statement_facts(num, pre, stmts=st.STATEMENTS)
    return write_fact(spark, facts, f"{run_folder(spark, 'statement_facts', output_dir)}/facts", by_statement=True)


def filing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing and period: total of balance-sheet fact values and number of fact rows."""
    num, pre = _inputs(spark, data_dir, "fs_num", "fs_pre")
    return st.filing_totals(st.statement_facts(num, pre, stmts=("BS",)))


def balance_sheet_metrics_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage, build the balance-sheet fact table, then each line's share of its filing total.

    Registers the staged inputs as the temporary views ``stg_num`` and
    ``stg_pre``, writes ``fact_balance_sheet`` and ``financial_metrics``
    (both partitioned by period) and returns the metrics table.
    """
    num, pre = _inputs(spark, data_dir, "fs_num", "fs_pre")
    staging.stage_num(num).createOrReplaceTempView("stg_num")
    staging.stage_pre(pre).createOrReplaceTempView("stg_pre")
    folder = run_folder(spark, "balance_sheet_metrics", output_dir)
    facts = write_fact(spark, st.statement_facts(num, pre, stmts=("BS",)), f"{folder}/fact_balance_sheet")
    metrics = st.share_of_total(facts)
    write_partitioned(metrics, f"{folder}/financial_metrics", ["year", "quarter"])
    return read_back(spark, f"{folder}/financial_metrics", METRICS_SCHEMA)


def company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-sheet facts with the filing company's name (every row, no display cap)."""
    num, pre, sub = _inputs(spark, data_dir, "fs_num", "fs_pre", "fs_sub")
    return st.facts_with_company(st.statement_facts(num, pre, stmts=("BS",)), sub)


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers denormalised with their filing and every presentation line of their concept."""
    num, sub, pre = _inputs(spark, data_dir, "fs_num", "fs_sub", "fs_pre")
    return st.statement_lines(num, sub, pre)


def report_date_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """statement_lines with the marts' dense rank of report dates (always 1, see operator)."""
    num, sub, pre = _inputs(spark, data_dir, "fs_num", "fs_sub", "fs_pre")
    return st.report_date_rank(st.statement_lines(num, sub, pre))


def write_mart(spark: SparkSession, mart: DataFrame, path: str) -> DataFrame:
    write_partitioned(mart, path, ["year", "quarter"])
    return read_back(spark, path, MART_SCHEMA)


def _mart_job(spark: SparkSession, data_dir: str, stmt: str, output_dir: str | None) -> DataFrame:
    num, sub, pre = _inputs(spark, data_dir, "fs_num", "fs_sub", "fs_pre")
    name = MART_TABLES[stmt]
    return write_mart(spark, st.statement_mart(num, sub, pre, stmts=(stmt,)),
                      f"{run_folder(spark, name, output_dir)}/{name}")


def balance_sheet_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Balance-sheet mart written partitioned by year and quarter."""
    return _mart_job(spark, data_dir, "BS", output_dir)


def income_statement_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Income-statement mart written partitioned by year and quarter."""
    return _mart_job(spark, data_dir, "IS", output_dir)


def cash_flow_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cash-flow mart written partitioned by year and quarter."""
    return _mart_job(spark, data_dir, "CF", output_dir)


def mart_period_overwrite(spark: SparkSession, data_dir: str, year: int = 2023, quarter: int = 4,
                          output_dir: str | None = None) -> DataFrame:
    """Materialise the balance-sheet mart one partition per period, then rebuild one period.

    The mart is written with every period in its
    own (year, quarter) partition; rows without a readable period form one
    partition of their own. The period (year, quarter) is then built again
    from inputs filtered to that period at the scan and replaces only its
    partition: the final table equals the mart with no row duplicated and other
    periods untouched.
    """
    num, sub, pre = _inputs(spark, data_dir, "fs_num", "fs_sub", "fs_pre")
    path = f"{run_folder(spark, 'balance_sheet_mart_by_period', output_dir)}/balance_sheet_mart"
    write_partitioned(st.statement_mart(num, sub, pre, stmts=("BS",)), path, ["year", "quarter"])
    rebuilt = st.statement_mart(num, sub, pre, stmts=("BS",), period=(year, quarter))
    write_partitioned(rebuilt, path, ["year", "quarter"], spark.createDataFrame([(year, quarter)], "year int, quarter int"))
    return read_back(spark, path, MART_SCHEMA)
