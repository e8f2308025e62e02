"""Streaming jobs over the order change topics, where a batch costs what it changes.

``OrderReplica`` keeps current copies of the order and status tables.  The
reports follow from them by differences: a batch takes the rows of the orders it
touched as they were and as they are now, and adds the new ones to sums and
counts and takes the old ones off.  No batch reads or writes a whole area or
shop again.

All tables are kept by key (``sinks.keyed_table``) under the batch id, so a
replayed batch writes the same rows, and a restart resumes from the streaming
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.shaping import row_key
from ordertide.operators.keyed import top_n_per_group
from ordertide.plans import orders as P
from ordertide.sinks.keyed_table import KeyedTable, matching, matching_join, side_by_side
from ordertide.sources import canal
from ordertide.streaming.common import BatchLog, run_to_end, table_stream

ORDER_DDL = ", ".join(f"{n} {t}" for n, t in canal.ORDER_COLUMNS)
STATUS_DDL = ", ".join(f"{n} {t}" for n, t in canal.STATUS_COLUMNS)
_IMAGE = ", ".join(f"{n}: {t}" for n, t in dict(canal.ORDER_COLUMNS + canal.STATUS_COLUMNS).items())
_CHANGE_KEY = ["_key", "topic", "kafka_partition", "payload_hash", "elem_pos"]


class OrderReplica:
    """Current order and status tables, and what each batch changed in them."""

    def __init__(self, spark: SparkSession, root: str):
        # First occurrences of all changes: a payload delivered again, in whatever batch, falls together with its first.
        self.log = KeyedTable(
            spark, f"{root}/log", "_key string, topic string, kafka_partition int, payload_hash string, elem_pos int, "
            f"img struct<op: string, tbl: string, {_IMAGE}>, first_offset bigint", _CHANGE_KEY, ["_key"],
            combine=canal.merge_firsts)
        # Status rows lie with their order, where joins look for them.
        self.tables = {"order": KeyedTable(spark, f"{root}/orders", ORDER_DDL, ["order_code"]),
                       "status": KeyedTable(spark, f"{root}/statuses", STATUS_DDL, ["order_code", "status_id"], ["order_code"])}
        self.quarantine, self.changes = BatchLog(spark, f"{root}/quarantine"), BatchLog(spark, f"{root}/changes")

    def current(self, name: str, upto: float = float("inf"), codes: DataFrame | None = None) -> DataFrame:
        """The order or status table, as of a batch, of some orders."""
        return self.tables[name].read(before=upto + 1, keys=codes)

    @staticmethod
    def _last(firsts: DataFrame, name: str) -> DataFrame:
        last = firsts.groupBy("_key").agg(
            F.max_by("img", F.struct("kafka_partition", "first_offset", "elem_pos")).alias(name))
        return last.where(F.col(f"{name}.op") != "-D")

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Apply one batch; returns the codes of the orders whose joined rows may have changed."""
        batch = batch.persist()
        self.quarantine.write(canal.quarantine(batch), batch_id)
        firsts = canal.multi_change_firsts(batch, {canal.ORDER_TABLE: (canal.ORDER_COLUMNS, "order_code"),
                                                   canal.STATUS_TABLE: (canal.STATUS_COLUMNS, "status_id")})
        self.log.merge(firsts.withColumn("_key", F.concat_ws(":", "tbl", "_key")), batch_id)
        batch.unpersist()
        keys = self.log.written(batch_id).select("_key").distinct()
        before = self._last(self.log.read(before=batch_id, keys=keys), "old")
        now = self._last(self.log.read(before=batch_id + 1, keys=keys), "new")
        self.changes.write(now.join(before, "_key", "full_outer"), batch_id)
        changed = self.changes.read(only=batch_id)

        def rows(side: str, table: str, columns: list) -> DataFrame:
            return changed.where(F.col(f"{side}.tbl") == table).select(*[F.col(f"{side}.{c}") for c, _ in columns])

        for name, (table, columns) in {"order": (canal.ORDER_TABLE, canal.ORDER_COLUMNS),
                                       "status": (canal.STATUS_TABLE, canal.STATUS_COLUMNS)}.items():
            new, key = rows("new", table, columns), self.tables[name].key
            gone = matching(rows("old", table, columns), new, key, "left_anti").withColumn("_gone", F.lit(True))
            self.tables[name].merge(new.unionByName(gone, allowMissingColumns=True), batch_id)
        codes = changed.select(F.explode(F.array("old.order_code", "new.order_code")).alias("order_code"))
        return codes.where("order_code IS NOT NULL").distinct()


def differences(table: KeyedTable, rows: DataFrame, codes: DataFrame, batch_id: int) -> DataFrame:
    """Make ``rows`` the rows of the orders ``codes`` in a table by order, and return what changed.

    Rows that a table no longer has come back with ``sign`` -1 and new ones with
    1; an order whose row stays the same has neither.
    """
    signed = (rows.select(*table.columns, F.lit(1).alias("sign"))
              .unionByName(table.read(before=batch_id, keys=codes).withColumn("sign", F.lit(-1)))
              .groupBy(*table.columns).agg(F.sum("sign").cast("int").alias("sign")).where("sign <> 0").persist())
    values = F.struct(*[c for c in table.columns if c not in table.key])
    last = signed.groupBy(*table.key).agg(F.max_by(values, "sign").alias("_row"), F.max("sign").alias("_sign"))
    table.merge(last.select(*table.key, "_row.*", (F.col("_sign") < 0).alias("_gone")), batch_id)
    return signed


def add_up(table: KeyedTable, delta: DataFrame, batch_id: int, alive: str) -> DataFrame:
    """Add ``delta`` to a table of sums and counts; a row goes when its count ``alive`` reaches zero.

    Returns the touched rows with their new values, and their old ones as ``was``.
    """
    delta, values = delta.persist(), [f for f in table.empty.schema if f.name not in table.key]
    old = table.read(before=batch_id, keys=delta.select(*table.key))
    was = F.struct(*[f.name for f in values])
    rows = delta.withColumn("was", F.lit(None)).unionByName(old.withColumn("was", was)).groupBy(*table.key).agg(
        *[F.coalesce(F.sum(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in values],
        F.first("was", ignorenulls=True).alias("was")).persist()
    table.merge(rows.withColumn("_gone", F.col(alive) == 0), batch_id)
    delta.unpersist()
    return rows


def _run(spark: SparkSession, base_dir: str, root: str, body, max_files: int | None, timeout_s: int):
    stream = table_stream(spark, base_dir, "canal_messages", max_files)
    writer = stream.writeStream.foreachBatch(body).option("checkpointLocation", f"{root}/checkpoint")
    run_to_end(writer, timeout_s)


def replicate_orders(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                     timeout_s: int | None = None) -> OrderReplica:
    """Run (or resume) the replica job over the change topics in ``base_dir``."""
    rep = OrderReplica(spark, root)
    _run(spark, base_dir, root, rep.apply, max_files, timeout_s)
    return rep


class AreaReportJob:
    """Keeps the area report current.

    The sales columns and the customer columns have a writer and files each.
    Orders are counted per area and buyer, so a buyer leaves an area's count
    with the last order, whatever else the area holds.
    """

    KEY = ["province", "city"]
    SUMS = {"order_pay_amt": "pay", "order_received_amt": "received", "eff_pay_amt": "pay", "eff_actual_amt": "received"}

    def __init__(self, spark: SparkSession, root: str):
        self.rep = OrderReplica(spark, root)
        area = "province string, city string"
        self.facts = KeyedTable(spark, f"{root}/order_facts", f"order_code string, {area}, buyer_nick string, "
                                "pay decimal(30,2), received decimal(30,2), has_refund boolean", ["order_code"])
        sums = ", ".join(f"{c} {P.MONEY}, n_{c} bigint" for c in self.SUMS)
        self.sales = KeyedTable(spark, f"{root}/area_sales", f"{area}, {sums}, order_cnt bigint, eff_order_cnt bigint", self.KEY)
        self.buyers = KeyedTable(spark, f"{root}/area_buyers",
                                 f"{area}, buyer_nick string, orders bigint, refunded bigint, clean bigint", [*self.KEY, "buyer_nick"])
        self.customers = KeyedTable(spark, f"{root}/area_customers",
                                    f"{area}, cntn_cus_qty bigint, rfnd_cus_qty bigint, cus_qty bigint", self.KEY)
        self.changes = BatchLog(spark, f"{root}/area_changes")

    def report(self, upto: float = float("inf"), areas: DataFrame | None = None) -> DataFrame:
        """The report as of a batch, of some areas."""
        rows = side_by_side(*[t.read(before=upto + 1, keys=areas) for t in (self.sales, self.customers)], key=self.KEY)
        known = {c: F.when(F.col(f"n_{c}") > 0, F.col(c)) for c in self.SUMS}
        known |= {c: F.coalesce(c, F.lit(0)) for c in self.customers.columns if c not in self.KEY}
        return rows.withColumns(known | {"rowkey": row_key(*self.KEY)}).select(*P.REPORT_COLUMNS)

    def write_sales(self, moves: DataFrame, batch_id: int) -> DataFrame:
        """Add the orders that came to the sales of their areas, and take off those that went."""
        sign, clean = F.col("sign"), ~F.col("has_refund")
        value = {c: F.when(clean, F.col(v)) if c.startswith("eff") else F.col(v) for c, v in self.SUMS.items()}
        return add_up(self.sales, moves.groupBy(*self.KEY).agg(
            *[F.sum(sign * v).alias(c) for c, v in value.items()],
            *[F.sum(F.when(v.isNotNull(), sign)).alias(f"n_{c}") for c, v in value.items()],
            F.sum(sign).alias("order_cnt"), F.sum(F.when(clean, sign)).alias("eff_order_cnt")), batch_id, "order_cnt")

    def write_customers(self, moves: DataFrame, batch_id: int) -> None:
        """Count the orders of each buyer, and for each area the buyers whose count left or reached zero."""
        sign, refund = F.col("sign"), F.col("has_refund")
        counts = add_up(self.buyers, moves.where("buyer_nick IS NOT NULL").groupBy(*self.buyers.key).agg(
            F.sum(sign).alias("orders"), F.sum(F.when(refund, sign)).alias("refunded"),
            F.sum(F.when(~refund, sign)).alias("clean")), batch_id, "orders")

        def turned(c: str) -> Column:
            return F.sum((F.col(c) > 0).cast("int") - F.coalesce((F.col(f"was.{c}") > 0).cast("int"), F.lit(0)))

        add_up(self.customers, counts.groupBy(*self.KEY).agg(
            turned("orders").alias("cntn_cus_qty"), turned("refunded").alias("rfnd_cus_qty"),
            turned("clean").alias("cus_qty")), batch_id, "cntn_cus_qty").unpersist()
        counts.unpersist()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        codes = self.rep.apply(batch, batch_id)
        orders, statuses = [self.rep.current(t, batch_id, codes) for t in ("order", "status")]
        moves = differences(self.facts, P.per_order(P.joined_rows(orders, statuses)), codes, batch_id)
        areas = self.write_sales(moves, batch_id)
        self.write_customers(moves, batch_id)
        # What the batch changed for readers of the report: new rows of touched areas, and areas without orders.
        now = self.report(batch_id, areas.select(*self.KEY)).withColumn("op", F.lit("upsert"))
        gone = areas.where("order_cnt = 0").select(*self.KEY, F.lit("delete").alias("op"))
        rows = now.unionByName(gone, allowMissingColumns=True)
        self.changes.write(rows.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "op", *P.REPORT_COLUMNS), batch_id)
        areas.unpersist()
        moves.unpersist()


def area_report_stream(spark: SparkSession, base_dir: str, root: str, max_files: int | None = None,
                       timeout_s: int | None = None) -> DataFrame:
    job = AreaReportJob(spark, root)
    _run(spark, base_dir, root, job, max_files, timeout_s)
    return job.report()


class TopPaidJob:
    """Keeps the daily top-n paid orders per shop current.

    Each shop has a reserve: the first orders of its ranking, ``RESERVE`` at
    most.  A leader that leaves is followed by the next one of the reserve; only
    when fewer than n are left are the shop's candidates ranked again.
    """

    RESERVE = 50

    def __init__(self, spark: SparkSession, root: str, day: str, n: int):
        self.rep = OrderReplica(spark, root)
        self.day, self.n = day, n
        row, by_shop = "shop_code string, order_code string, order_pay_amt decimal(20,2)", ["shop_code", "order_code"]
        self.facts = KeyedTable(spark, f"{root}/paid_orders", row, ["order_code"])
        self.candidates = KeyedTable(spark, f"{root}/candidates", row, by_shop, ["shop_code"])
        # ``whole``: the reserve holds all candidates of the shop.
        self.reserve = KeyedTable(spark, f"{root}/reserve", f"{row}, whole boolean", by_shop, ["shop_code"])
        self.serving = KeyedTable(spark, f"{root}/top_serving", "shop_code string, rank_no int, order_code string, "
                                  "order_pay_amt decimal(20,2)", ["shop_code", "rank_no"])

    def _first(self, rows: DataFrame, n: int) -> DataFrame:
        return top_n_per_group(rows, ["shop_code"], [F.col("order_pay_amt").desc(), F.col("order_code").asc()], n)

    def _reserve(self, rows: DataFrame) -> DataFrame:
        """The reserve of each shop from ``rows``, which start its ranking; ``whole`` if they are all of it."""
        first = self._first(rows, self.RESERVE + 1)
        more = first.groupBy("shop_code").agg((F.max("rank_no") > self.RESERVE).alias("_more"))
        return matching_join(first, more, ["shop_code"]).withColumn("whole", F.col("whole") & ~F.col("_more")).where(
            F.col("rank_no") <= self.RESERVE).drop("_more")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        codes = self.rep.apply(batch, batch_id)
        orders, statuses = [self.rep.current(t, batch_id, codes) for t in ("order", "status")]
        moves = differences(self.facts, P.paid_orders_from(orders, statuses, self.day), codes, batch_id)
        last = moves.groupBy("shop_code", "order_code").agg(
            F.max_by("order_pay_amt", "sign").alias("order_pay_amt"), (F.max("sign") < 0).alias("_gone"))
        self.candidates.merge(last, batch_id)

        shops = moves.select("shop_code").distinct()
        old = self.reserve.read(before=batch_id, keys=shops).persist()
        end = old.groupBy("shop_code").agg(F.max(F.struct(-F.col("order_pay_amt"), "order_code")).alias("_end"),
                                           F.first("whole").alias("whole"))
        # What is not in the reserve ranks below its end, so a new order above that end belongs into it.
        place = F.struct(-F.col("order_pay_amt"), "order_code")
        new = matching_join(moves.where("sign > 0").drop("sign"), end, ["shop_code"], "left").withColumn(
            "whole", F.coalesce("whole", F.lit(True))).where(F.col("whole") | (place < F.col("_end"))).drop("_end")
        kept = matching(old, moves, ["shop_code", "order_code"], "left_anti")
        now = self._reserve(kept.unionByName(new)).persist()
        # A reserve that ran out although the shop has more candidates is filled again.
        left = now.groupBy("shop_code").agg(F.count("*").alias("_left"))
        short = matching_join(end.where("NOT whole").select("shop_code"), left, ["shop_code"], "left").where(
            F.coalesce("_left", F.lit(0)) < self.n).select("shop_code").persist()
        if not short.isEmpty():
            again = self.candidates.read(before=batch_id + 1, keys=short).withColumn("whole", F.lit(True))
            now = matching(now, short, ["shop_code"], "left_anti").unionByName(self._reserve(again)).persist()
        gone = matching(old, now, self.reserve.key, "left_anti").withColumn("_gone", F.lit(True))
        self.reserve.merge(now.unionByName(gone, allowMissingColumns=True), batch_id)

        top = now.where(F.col("rank_no") <= self.n)
        ranks = self.serving.read(before=batch_id, keys=shops)
        gone = matching(ranks, top, self.serving.key, "left_anti").withColumn("_gone", F.lit(True))
        self.serving.merge(top.unionByName(gone, allowMissingColumns=True), batch_id)
        for held in (short, now, old, moves):
            held.unpersist()


def shop_top_two_stream(spark: SparkSession, base_dir: str, root: str, day: str = "2026-03-15", n: int = 2,
                        max_files: int | None = None, timeout_s: int | None = None) -> DataFrame:
    job = TopPaidJob(spark, root, day, n)
    _run(spark, base_dir, root, job, max_files, timeout_s)
    return job.serving.read()


# --------------------------------------------------------- named jobs
def order_tables_replica(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order table maintained from the change stream (the status
    table is maintained alongside)."""
    from ordertide.session import job_folder
    rep = replicate_orders(spark, base_dir, job_folder(spark, "order_replica", base_dir))
    return rep.current("order")


def area_report_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area report serving table kept current from the change stream."""
    from ordertide.session import job_folder
    return area_report_stream(spark, base_dir, job_folder(spark, "area_report", base_dir))


def shop_top_two_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily top-2 paid orders per shop kept current from the change stream."""
    from ordertide.session import job_folder
    return shop_top_two_stream(spark, base_dir, job_folder(spark, "shop_top_two", base_dir))


def area_report_changelog(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Serving-table changes of the streamed area report, per micro-batch:
    an upsert for every touched area and a delete for every area that lost
    its last placed row."""
    from ordertide.session import job_folder
    root = job_folder(spark, "area_changes", base_dir)
    job = AreaReportJob(spark, root)
    _run(spark, base_dir, root, job, max_files, 1800)
    return job.changes.read()


def shop_top_two_changelog(spark: SparkSession, base_dir: str, max_files: int | None = None) -> DataFrame:
    """Serving-table changes of the streamed daily top-2, per micro-batch:
    upserts for the current ranks of touched shops, deletes for ranks that
    no longer exist."""
    from ordertide.session import job_folder
    root = job_folder(spark, "top_changes", base_dir)
    job = TopPaidJob(spark, root, "2026-03-15", 2)
    _run(spark, base_dir, root, job, max_files, 1800)
    op = F.when(F.col("_gone"), F.lit("delete")).otherwise(F.lit("upsert"))
    return job.serving.written().select("batch_id", op.alias("op"), "shop_code", "rank_no", "order_code", "order_pay_amt")
