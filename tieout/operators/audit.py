"""Reports for bookkeepers and auditors over the ledger alone: why transactions fail, and money that moves in circles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import ledger_cents, money
from tieout.functions.text import entry_parent
from tieout.operators import contracts
from tieout.operators.ledger import debit_amount, transaction_violations, zero
from tieout.schemas import CREDIT, DEBIT, MONEY_SUM, TOLERANCE
from tieout.sources.paths import fresh_dir
from tieout.sources.tables import write_table

#: Links of a graph that one task may search.
MOST_LINKS = 2_000


def _passes(legs: Column, tolerance: Decimal) -> Column:
    """Whether the ``legs`` among a group's rows would pass both checks of a transaction."""
    net = F.sum(F.when(legs, F.when(F.col("side") == DEBIT, F.col("cents")).otherwise(-F.col("cents"))))
    return (F.count_if(legs) >= 2) & (F.abs(net) <= money(tolerance))


def imbalance_causes(ledger: DataFrame, tolerance: Decimal = TOLERANCE) -> DataFrame:
    """Every transaction that fails a check, with the likeliest cause.

    REPEATED: it passes once equal ledger rows count only once. MISPOSTED: it passes if, besides, each leg counts for the
    transaction that its entry id names. REJECTED: a rejected leg belongs to it by either id. Otherwise UNEXPLAINED.

    Only ledger rows that name a failing transaction are compared with each other.
    """
    failing = transaction_violations(contracts.clean_ledger(ledger), tolerance).select(
        F.col("txn_id").alias("failing_id"), "violation", (F.col("debits") - F.col("credits")).cast(MONEY_SUM).alias("difference")
    )
    named = F.array_distinct(F.array("txn_id", entry_parent(F.col("entry_id"))))
    rows = ledger.withColumn("failing_id", F.explode(named)).join(failing, "failing_id").distinct()
    valid = contracts.is_valid_leg()
    own, posted = F.col("txn_id") == F.col("failing_id"), entry_parent(F.col("entry_id")) == F.col("failing_id")
    cause = (
        F.when(_passes(F.col("valid") & own, tolerance), "REPEATED")
        .when(_passes(F.col("valid") & posted, tolerance), "MISPOSTED")
        .when(F.count_if(~F.col("valid")) > 0, "REJECTED")
        .otherwise("UNEXPLAINED")
    )
    return (
        rows.withColumn("valid", valid)
        .withColumn("cents", F.when(F.col("valid"), ledger_cents(F.col("amount"))))
        .groupBy(F.col("failing_id").alias("txn_id"), "violation", "difference")
        .agg(cause.alias("cause"))
        .select("txn_id", "violation", "cause", "difference")
    )


def _spread(edges: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """``labels`` (node, label) lowered along ``edges`` (u, v) until each node has the least label that reaches it."""
    turn, lowered = 0, True
    while lowered:
        reached = edges.join(labels, edges["u"] == labels["node"]).select(F.col("v").alias("node"), "label", F.lit(True).alias("new"))
        every = reached.union(labels.withColumn("new", F.lit(False)))
        least = every.groupBy("node").agg(F.min("label").alias("label"), F.min(F.when(~F.col("new"), F.col("label"))).alias("before"))
        found = write_table(least, f"{folder}/labels-{turn}")
        lowered = not found.where("before IS NULL OR label < before").isEmpty()
        labels, turn = found.select("node", "label"), turn + 1
    return labels


def _on_cycles(edges: DataFrame, folder: str) -> DataFrame:
    """``edges`` without those that start where none arrives or end where none leaves, over and over."""
    count, turn = -1, 0
    while (left := edges.count()) != count:
        starts, ends = edges.select(F.col("u").alias("v")).distinct(), edges.select(F.col("v").alias("u")).distinct()
        edges = write_table(edges.join(starts, "v", "left_semi").join(ends, "u", "left_semi").select("u", "v"), f"{folder}/trimmed-{turn}")
        count, turn = left, turn + 1
    return edges


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes of ``edges`` (u, v) that can reach each other; a lone node has no row.

    Each turn, every node takes the least node that reaches it as its colour. The nodes of a colour that
    reach that least node are one component; they leave the graph. No component is ever gathered in one task.
    """
    spark = edges.sparkSession
    folder = fresh_dir(spark, "strongly-connected")
    turn, found = 0, None
    edges = edges.where("u <> v").distinct()
    while True:
        at = f"{folder}/turn-{turn}"
        edges = _on_cycles(write_table(edges, f"{at}/edges"), at)
        if found is not None and edges.isEmpty():
            return found
        nodes = edges.select(F.col("u").alias("node")).distinct()
        colours = _spread(edges, nodes.withColumn("label", F.col("node")), f"{at}/forward")
        of_u, of_v = (colours.select(F.col("node").alias(end), F.col("label").alias(f"{end}_colour")) for end in ("u", "v"))
        coloured = edges.join(of_u, "u").join(of_v, "v")
        inside = write_table(coloured.where("u_colour = v_colour").select(F.col("v").alias("u"), F.col("u").alias("v")), f"{at}/inside")
        roots = colours.where("node = label")
        members = _spread(inside, roots, f"{at}/backward").select("node", F.col("label").alias("component"))
        found = members if found is None else found.union(members)
        gone = members.select("node")
        edges = edges.join(gone, edges["u"] == gone["node"], "left_anti").join(gone, edges["v"] == gone["node"], "left_anti")
        turn += 1


def circles(ends: Iterable[tuple[str, str, bool]]) -> list[tuple[list[str], int]]:
    """The groups of accounts that reach each other, each with the number of transactions between them.

    ``ends`` are transaction, account and whether the account is credited.
    """
    after, before = defaultdict(set), defaultdict(set)
    for txn_id, account, credited in ends:
        u, v = ((account,), (txn_id, None)) if credited else ((txn_id, None), (account,))
        after[u].add(v)
        before[v].add(u)

    def walk(start: tuple, links: dict, seen: set) -> list[tuple]:
        """All nodes newly reached from ``start``, each after those reached through it."""
        seen.add(start)
        done, path = [], [(start, iter(links.get(start, ())))]
        while path:
            node, rest = path[-1]
            new = next((other for other in rest if other not in seen), None)
            if new is None:
                done.append(path.pop()[0])
            else:
                seen.add(new)
                path.append((new, iter(links.get(new, ()))))
        return done

    seen, order, found = set(), [], []
    for node in list(after):
        if node not in seen:
            order += walk(node, after, seen)
    seen = set()
    for node in reversed(order):
        if node not in seen:
            group = set(walk(node, before, seen))
            accounts = sorted(name[0] for name in group if len(name) == 1)
            if len(accounts) > 1:
                moves = sum(len((after[name] | before[name]) & group) > 1 for name in group if len(name) == 2)
                found.append((accounts, moves))
    return found


def circular_bookings(legs: DataFrame, most_links: int = MOST_LINKS) -> DataFrame:
    """Groups of accounts between which the same sum moved in a circle within one month.

    A transaction moves its value from the accounts it credits to those it debits. It is a node of the graph
    itself, so one with many legs adds a link per leg, not one per pair of accounts. The graph of a month and amount is searched
    at once if it has at most ``most_links`` links, and otherwise turn by turn over the cluster.
    """
    debit_date = F.when(F.col("side") == DEBIT, F.col("entry_date"))
    moved = (
        legs.groupBy("txn_id")
        .agg(F.coalesce(F.min(debit_date), F.min("entry_date")).alias("booked_on"), F.sum(debit_amount()).cast(MONEY_SUM).alias("amount"))
        .where(F.col("amount") != zero())
        .select("txn_id", F.trunc("booked_on", "month").alias("month"), "amount")
    )
    ends = legs.select("txn_id", "account", (F.col("side") == CREDIT).alias("credited")).distinct().join(moved, "txn_id")
    folder = fresh_dir(legs.sparkSession, "circular-bookings")
    ends = write_table(ends, f"{folder}/ends")
    sizes = write_table(ends.groupBy("month", "amount").agg(F.count("*").alias("links")), f"{folder}/sizes")
    # A circle takes two transactions with two links each.
    small = ends.join(sizes.where(F.col("links").between(4, most_links)), ["month", "amount"])
    search = F.udf(circles, "array<struct<accounts: array<string>, transactions: bigint>>")
    found = (
        small.groupBy("month", "amount")
        .agg(F.collect_list(F.struct("txn_id", "account", "credited")).alias("ends"))
        .select("month", "amount", F.explode(search("ends")).alias("circle"))
        .select("month", "amount", F.col("circle.accounts")[0].alias("first_account"), "circle.accounts", "circle.transactions")
    )
    large = sizes.where(F.col("links") > most_links)
    return found if large.isEmpty() else found.union(_large_circles(ends.join(large, ["month", "amount"]), folder))


def _large_circles(ends: DataFrame, folder: str) -> DataFrame:
    def node(name: str, is_account: bool) -> Column:
        return F.struct("month", "amount", F.lit(is_account).alias("is_account"), F.col(name).alias("name"))

    account, transaction = node("account", True), node("txn_id", False)
    credited = F.col("credited")
    links = ends.select(F.when(credited, account).otherwise(transaction).alias("u"), F.when(credited, transaction).otherwise(account).alias("v"))
    links = write_table(links, f"{folder}/links")
    members = strongly_connected(links)
    accounts = (
        members.where("node.is_account")
        .groupBy("component")
        .agg(F.array_sort(F.collect_set("node.name")).alias("accounts"))
        .where(F.size("accounts") > 1)
    )
    # A transaction that only moves money within one account touches no second one of the group.
    first, second = F.col("u"), F.col("v")
    from_account = F.col("u.is_account")
    touched = links.select(F.when(from_account, second).otherwise(first).alias("node"), F.when(from_account, first).otherwise(second).alias("account"))
    inside = members.select(F.col("node").alias("account"), F.col("component").alias("account_component"))
    counted = (
        members.where("NOT node.is_account")
        .join(touched, "node")
        .join(inside, "account")
        .where("component = account_component")
        .groupBy("component", "node")
        .agg((F.min("account.name") != F.max("account.name")).alias("moves"))
        .groupBy("component")
        .agg(F.count_if("moves").alias("transactions"))
    )
    return accounts.join(counted, "component").select(
        "component.month", "component.amount", F.col("accounts")[0].alias("first_account"), "accounts", "transactions"
    )
