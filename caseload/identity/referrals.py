"""Client referral chains and their downline value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.money import MONEY_TOTAL, null_to_zero, total
from caseload.operators.chains import chain_roots, descendant_totals
from caseload.operators.joins import join_lookup
from caseload.operators.picks import first_per_key
from caseload.operators.skew import HotKeys
from caseload.sources.scratch import materialize
from caseload.sources.warehouse import Warehouse


def build_referral_graph(intakes: DataFrame, matters: DataFrame) -> DataFrame:
    """Return one ``node`` per client number, with its referrer as ``parent`` and its ``own_value``.

    The referrer comes from the client's earliest intake that references another known client.
    """
    accounts = matters.filter(F.isnotnull("client_account_number")).selectExpr(
        "id AS matter_id", "client_account_number AS node", "contract_total"
    )
    clients = accounts.groupBy("node").agg(total("contract_total").alias("own_value"))
    referrals = intakes.filter(
        "matter_id IS NOT NULL AND referred_by_client_number IS NOT NULL"
    )
    referrals = referrals.withColumnRenamed("referred_by_client_number", "parent")

    known_clients = clients.selectExpr("node AS parent")
    candidates = join_lookup(
        referrals, known_clients, "parent", row_id="id", how="left_semi"
    )
    hot_keys = HotKeys(referrals, "matter_id")
    candidates = join_lookup(
        candidates, accounts, "matter_id", row_id="id", how="inner", hot=hot_keys
    )
    referrers = first_per_key(
        candidates.filter("parent <> node"), ["node"], ["created_date", "id"]
    )
    return clients.join(referrers.select("node", "parent"), "node", "left")


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's referrer, root client and depth. Chains with a cycle have no root."""
    tables = Warehouse(spark, data_dir)
    return chain_roots(
        build_referral_graph(tables["intakes"], tables["matters"])
    ).selectExpr(
        "node AS client_number",
        "parent AS referrer",
        "root AS root_client",
        "CAST(depth AS INT) AS depth",
        "root IS NULL AS circular",
    )


def referral_downline_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and contract value of each client's direct and indirect referrals."""
    tables = Warehouse(spark, data_dir)
    graph = materialize(build_referral_graph(tables["intakes"], tables["matters"]))
    totals = descendant_totals(
        graph.selectExpr("node", "parent", "1L AS clients", "own_value AS value"),
        ["clients", "value"],
    )
    direct_counts = graph.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("direct")
    )
    return (
        graph.join(totals, "node")
        .join(direct_counts, "node", "left")
        .select(
            F.col("node").alias("client_number"),
            "own_value",
            null_to_zero("direct").alias("direct_referrals"),
            F.expr("clients - 1").alias("downline_clients"),
            F.expr("value - own_value").cast(MONEY_TOTAL).alias("downline_value"),
        )
    )
