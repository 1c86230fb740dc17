"""Submitting quarantined records again, after rules or accepted history have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions.text import coordinate_key
from eventgate.operators.classify import classify, newly_accepted, publication_disposition
from eventgate.operators.strict import strict_validate
from eventgate.plans.acceptance import batch_history
from eventgate.plans.steps import staged
from eventgate.sources.tables import PARQUET, TableFormat, history_scan, insert_only_merge, read_table


def redrive_quarantine(spark: SparkSession, accepted_path: str, quarantine_path: str, stored_as: TableFormat = PARQUET) -> DataFrame:
    """Judge all quarantined records as one new batch, accept what passes now, and report every record.

    The report has each record's old reason, its outcome, and the reason why it
    stays. Only the raw evidence is judged; stored reasons and ids play no part.
    Quarantine rows are kept as evidence, and stored accepted rows never change. Doing
    it again turns accepted records into repeats and changes nothing else.
    """
    quarantine = read_table(spark, quarantine_path, C.QUARANTINE_SCHEMA, stored_as)
    if quarantine is None:
        quarantine = spark.createDataFrame([], C.QUARANTINE_SCHEMA)
    validated = staged(strict_validate(quarantine.select(*C.RAW_COLUMNS)), "redriven")
    history = batch_history(history_scan(spark, accepted_path, stored_as), validated)
    # Staged, as accepting rows changes the history that the outcome depends on.
    classified = staged(classify(validated, history, keep=lambda reference: staged(reference, "reference")), "redriven-classified")
    insert_only_merge(newly_accepted(classified), accepted_path, ["eventId"], C.ACCEPTED_COLUMNS, stored_as)
    outcomes = publication_disposition(classified).select(
        coordinate_key(F.col("topic"), F.col("partition"), F.col("offset")).alias("quarantine_key"),
        F.col("disposition").alias("outcome"),
        F.col("reason").alias("new_reason"),
        "eventId",
    )
    reasons = quarantine.select("quarantine_key", F.col("quarantine_reason").alias("old_reason"))
    return reasons.join(outcomes, "quarantine_key").select("quarantine_key", "old_reason", "outcome", "new_reason", "eventId")
