"""Source tables of the lending warehouse, read with declared schemas.

Declaring the schema keeps a run independent of whatever types a file happens to carry and
lets Spark prune columns and push filters into the Parquet scan.  Each table lives in
``{root}/{name}.parquet`` (a file or a directory of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "customers": (
        "id BIGINT, high_confidence_fraud_indicator BOOLEAN, created_at TIMESTAMP_NTZ, "
        "home_state STRING"
    ),
    "customer_applications": (
        "id BIGINT, customer_id BIGINT, product_type STRING, channel STRING, "
        "created_at TIMESTAMP_NTZ"
    ),
    "loans": (
        "id BIGINT, customer_application_id BIGINT, customer_id BIGINT, "
        "created_date TIMESTAMP_NTZ, loan_processing_start_time TIMESTAMP_NTZ, status STRING, "
        "state STRING, payment_method STRING, loan_amount DECIMAL(18,2), amount_cents BIGINT, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "fraud_decisions": (
        "id BIGINT, customer_application_id BIGINT, created_at TIMESTAMP_NTZ, decision STRING, "
        "model_scores STRING"
    ),
    "customer_fraud_reasons": (
        "id BIGINT, customer_id BIGINT, customer_fraud_reason_type_id BIGINT, source STRING, "
        "detail STRING, created_at TIMESTAMP_NTZ"
    ),
    "confirmed_fraud_logs": (
        "id BIGINT, customer_id BIGINT, confirmed_by STRING, note STRING, created_at TIMESTAMP_NTZ"
    ),
    "verification_decisions": (
        "id BIGINT, customer_application_id BIGINT, created_at TIMESTAMP_NTZ, row_num_recent INT, "
        "risk_summary_identity_high INT, risk_summary_identity_medium INT, "
        "risk_summary_identity_low INT"
    ),
    "installments": (
        "loan_id BIGINT, installment_number INT, installment_date DATE, amount_due DECIMAL(18,2)"
    ),
    "fraud_reason_types": "id BIGINT, name STRING, is_third_party BOOLEAN",
}

# The six tables the base table is built from.
BASE_TABLES = (
    "customer_applications",
    "loans",
    "customers",
    "customer_fraud_reasons",
    "fraud_decisions",
    "confirmed_fraud_logs",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Sources:
    """Lazy mapping of table name to DataFrame for one warehouse root.

    Tables are read on first use, so a job only touches the files it needs; tests and other
    callers can pass DataFrames directly with :meth:`of`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames=None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} was given")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]


def read_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)
