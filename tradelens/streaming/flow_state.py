"""Streams of landed trade that append to tables, which readers add up or put in order.

``exporter_changes`` remembers the surviving value of every flow and returns by how much a batch moves each
exporter's total.  ``log_versions`` keeps each distinct row once and finds repeats by the log itself, so it needs no
state besides.  Nothing is ever too late, so there is no watermark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tradelens.functions.codes import SEMICONDUCTOR_HEADINGS, code_has_prefix
from tradelens.functions.money import as_decimal, positive_number, scale_value
from tradelens.operators.lookup import bounded_broadcast, country_lookup
from tradelens.operators.versions import read_if_present
from tradelens.schemas import TRADE_FLOWS
from tradelens.streaming.trade_stream import run_to_end

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Each year's flows are kept in so many pieces of about equal size.  A batch rewrites the pieces that it touches, so
# a stream over more than some hundred million flows a year wants more; the number can't change later.
PIECES = 32
FLOW = ["exporter", "importer", "product"]
# What decides which of a flow's landings survives: kind ranks null below numbers and NaN above them.
ORDER = ["landed", "src_file", "kind", "value"]
CHANGES = "year int, exporter_code int, flows long, cents long"


class SurvivingFlows(StatefulProcessor):
    """Keeps the latest landing of each flow of a piece, and returns what a batch changes per exporter."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.flows = handle.getValueState("flows", "flows binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        landed = pd.concat(list(rows))[[*FLOW, *ORDER, "cents"]]
        held = self.flows.get()
        before = pa.ipc.open_stream(held[0]).read_pandas() if held else landed.iloc[:0]
        after = pd.concat([before, landed]).sort_values(ORDER).drop_duplicates(FLOW, keep="last")
        table = pa.Table.from_pandas(after, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        self.flows.update((sink.getvalue().to_pybytes(),))
        change = self.totals(after).sub(self.totals(before), fill_value=0).astype("int64")
        change = change[(change != 0).any(axis=1)].reset_index()
        yield pd.DataFrame({"year": key[0], "exporter_code": change["exporter"], "flows": change["flows"],
                            "cents": change["cents"]})

    @staticmethod
    def totals(flows: pd.DataFrame) -> pd.DataFrame:
        """Flows with a value and their cents, per exporter."""
        return flows[flows["cents"] > 0].groupby("exporter")["cents"].agg(flows="count", cents="sum")

    def close(self) -> None:
        pass


def exporter_changes(landed: DataFrame, pieces: int = PIECES) -> DataFrame:
    """From a stream of landed trade: how much each batch changes an exporter's semiconductor flows of a year.

    The changes of a year add up to its number of current flows and their value in cents.  Scope and conversion are
    those of silver; of a flow's landings the latest survives, also if that has no value any more.
    """
    usd = scale_value("v", 1000.0, 2)
    number = F.col("v").isNotNull() & ~F.isnan("v")
    rows = landed.where(code_has_prefix("k", list(SEMICONDUCTOR_HEADINGS))).select(
        F.col("t").alias("year"), F.pmod(F.xxhash64("i", "j"), F.lit(pieces)).alias("piece"),
        F.col("i").alias("exporter"), F.col("j").alias("importer"), F.col("k").alias("product"),
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', loaded_at)").alias("landed"), "src_file",
        F.when(F.col("v").isNull(), 0).when(number, 1).otherwise(2).alias("kind"),
        F.when(number, F.col("v")).otherwise(0.0).alias("value"),
        F.when(positive_number(usd), as_decimal(usd, 2) * 100).otherwise(0).cast("long").alias("cents"))
    return rows.groupBy("year", "piece").transformWithStateInPandas(
        SurvivingFlows(), CHANGES, outputMode="append", timeMode="none")


def append_stream(rows: DataFrame, folder: str) -> None:
    """Append what has landed since the last call to the table at folder/rows, and return once that is done.

    Progress and state are kept in folder/progress.  Spark lists the files of finished batches only, so readers never
    see a batch that broke off, and a batch that runs again isn't there twice.
    """
    spark = rows.sparkSession
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
                 .start(f"{folder}/rows"))
    finally:
        spark.conf.set(STATE_PROVIDER, before)
    query.awaitTermination()


def unseen_rows(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Each distinct row of the batch that the log doesn't hold.

    Equal rows have landed at the same time, so only that span of the log's years and landing times is read.
    """
    span = batch.agg(*[f(c).cast("string").alias(f"{name}_{c}") for c in ("t", "loaded_at")
                       for name, f in (("first", F.min), ("last", F.max))]).first()
    for c in ("t", "loaded_at"):
        first, last = (F.lit(span[f"{name}_{c}"]).cast(log.schema[c].dataType) for name in ("first", "last"))
        log = log.where(F.col(c).isNull() | F.col(c).between(first, last))
    both = batch.withColumn("stored", F.lit(False)).unionByName(log.withColumn("stored", F.lit(True)))
    return both.groupBy(*batch.columns).agg(F.max("stored").alias("stored")).where("NOT stored").drop("stored")


def log_versions(landed: DataFrame, folder: str) -> None:
    """Append each distinct row of a stream of landed trade once to the table at folder/rows, however often it lands.

    Progress is kept in folder/progress.  A batch that broke off runs again and adds only what it hadn't written.
    """
    def append(batch: DataFrame, _: int) -> None:
        rows = batch.select(*TRADE_FLOWS.names)
        log = read_if_present(batch.sparkSession, f"{folder}/rows", TRADE_FLOWS)
        new = rows.dropDuplicates() if log.isEmpty() else unseen_rows(rows, log)
        new.write.mode("append").partitionBy("t").parquet(f"{folder}/rows")

    run_to_end(landed.writeStream.foreachBatch(append).option("checkpointLocation", f"{folder}/progress")
               .trigger(availableNow=True).start())


def summed_changes(changes: DataFrame, countries: DataFrame) -> DataFrame:
    """Current flows and their value per exporter and year, with the exporter's name."""
    totals = changes.groupBy("exporter_code", "year").agg(
        F.sum("flows").alias("flows"), (F.sum("cents").cast("decimal(38,2)") / 100).cast("double").alias("total_usd"))
    names = bounded_broadcast(country_lookup(countries, ["country_name"]).select(
        F.col("country_code").alias("exporter_code"), F.col("country_name").alias("exporter_name")), proof=countries)
    return totals.where("flows > 0").join(names, "exporter_code", "left").select(
        "exporter_code", "year", "exporter_name", "flows", "total_usd")


def flow_history(versions: DataFrame) -> DataFrame:
    """Every version of every flow with the time it was valid; versions are distinct landed rows.

    A version that landed late stands where its landing time puts it, and its neighbours follow from that.
    """
    of_flow = Window.partitionBy("t", "i", "j", "k").orderBy("loaded_at", "src_file", "v", "q")
    return versions.select(
        F.col("t").alias("year"), F.col("i").alias("exporter_code"), F.col("j").alias("importer_code"),
        F.col("k").alias("product_code"), F.row_number().over(of_flow).alias("version_no"),
        F.col("v").alias("value_k_usd"), F.col("q").alias("quantity_t"), "src_file",
        F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(of_flow).alias("valid_to"))
