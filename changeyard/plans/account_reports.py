"""Reports on an entity over time: lost changes, net changes, balances by day, and nested documents.

All of them apply a change feed's records in the order of :mod:`changeyard.plans.entity_state`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeyard.functions.text import strip_separators
from changeyard.operators import state as st
from changeyard.plans import entity_state as es
from changeyard.plans.sqltext import VALID_CHANGE_RECORDS, ccell, clean
from changeyard.session import checkpoint_dir
from changeyard.sources import landing as ld

ADDR, PREF = 2, 3
ADDRESS_FIELDS = ("acct_id", "addr_seq", "line1", "line2", "city", "region", "postcode", "country", "valid_from", "valid_to", "kind")
PREFERENCE_FIELDS = ("acct_id", "pref_code", "value", "source", "updated_by")


def missed_changes(spark: SparkSession, folder: str, feed_id: int = es.ACCT) -> DataFrame:
    """Updates and deletes whose before image isn't the row that earlier changes left under its key.

    Such a difference shows that a change in between never arrived. ``differing`` names
    the columns; ``held_since`` is the commit time of the row held.
    """
    t = ld.LandingTables.load(spark, folder)
    feed, names = ld.feed_row(t, feed_id), es.image_names(t, feed_id)
    op, same = F.col("op"), F.col("before_key").eqNullSafe(F.col("after_key"))

    def event(key: str, tested: bool, held: bool) -> Column:
        return F.struct(F.col(key).alias("key"), F.lit(tested).alias("tested"), F.lit(held).alias("held"))

    events = F.array(
        F.when(op == "I", event("after_key", False, True)),
        F.when(op == "D", event("before_key", True, False)),
        F.when((op == "U") & same, event("before_key", True, True)),
        F.when((op == "U") & ~same, event("before_key", True, False)),
        F.when((op == "U") & ~same, event("after_key", False, True)),
    )
    changes = es.ordered_changes(t, feed_id).select("op", F.struct("ord.commit_ts", "ord.txn_id", "ord.line").alias("ord"), F.explode(F.array_compact(events)).alias("e"))
    single = st.bucketed(changes.select("op", "ord", "e.*")).dropDuplicates(["key", "_b", "ord"])
    before = st.neighbour(single, F.when(F.col("held"), F.struct("ord.commit_ts", "ord.line")), "row", "lag")
    images = before.filter(F.col("tested") & F.col("row").isNotNull()).select(
        "op", "ord", "row.commit_ts", es.image_of(feed, F.col("ord.line"), "before").alias("said"), es.image_of(feed, F.col("row.line")).alias("was")
    )

    # one pass over both images: the filter below is pushed down and would repeat anything that is used twice
    unequal = F.zip_with("said", "was", lambda x, y: ~strip_separators(x).eqNullSafe(strip_separators(y)))
    columns = F.array(*[F.lit(n if i >= feed["key_cols"] else None) for i, n in enumerate(names)])
    differing = F.array_compact(F.zip_with(unequal, columns, lambda differs, name: F.when(differs, name)))
    return (
        images.withColumn("differing", differing)
        .filter(F.size("differing") > 0)
        .select(
            F.col("said")[0].alias(names[0]),
            F.col("ord.commit_ts").alias("commit_ts"),
            F.col("ord.txn_id").alias("txn_id"),
            "op",
            "differing",
            F.col("commit_ts").alias("held_since"),
        )
    )


def net_changes(
    spark: SparkSession,
    folder: str,
    since: str = "2026-03-10 00:00:00.000000",
    until: str = "2026-03-17 00:00:00.000000",
    feed_id: int = es.ACCT,
) -> DataFrame:
    """One insert, update or delete per key whose row at commit time ``until`` isn't that at ``since``.

    Both states come out of one aggregation. A key with equal rows gives nothing,
    however often it changed in between.
    """
    if since > until:
        raise ValueError(f"{since!r} is after {until!r}")
    t = ld.LandingTables.load(spark, folder)
    feed, names = ld.feed_row(t, feed_id), es.image_names(t, feed_id)
    event = F.struct("ord", "kind")
    ends = es.state_events(t, feed_id, until=until).groupBy("key").agg(
        F.max(F.when(F.col("ord.commit_ts") <= F.lit(since), event)).alias("old"), F.max(event).alias("new")
    )

    def image(side: str) -> Column:
        return F.when(F.col(f"{side}.kind") == st.SET, es.image_of(feed, F.col(f"{side}.ord.line")))

    def row(side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.struct(*[F.col(side)[i].alias(n) for i, n in enumerate(names) if i > 0]))

    # a key that saw no event after ``since`` has the same one at both ends
    moved = ends.filter(~F.col("old").eqNullSafe(F.col("new"))).select("key", image("old").alias("a"), image("new").alias("b"))
    op = F.when(F.col("a").isNull(), "I").when(F.col("b").isNull(), "D").otherwise("U")
    return moved.filter(~F.col("a").eqNullSafe(F.col("b"))).select(
        F.col("key")[0].alias(names[0]), op.alias("op"), row("a").alias("before"), row("b").alias("after")
    )


def daily_branch_balances(
    spark: SparkSession, folder: str, first_day: str = "2026-03-01", days: int = 28, feed_id: int = es.ACCT
) -> DataFrame:
    """Live accounts and their total balance per branch at the end of each day.

    Each key's last event of a day is kept. A row then adds to its branch on the day
    it begins to hold and takes away on the day another event replaces it; running sums
    per branch give the totals, so no row per account and day is made. A balance that
    isn't written as digits with two decimals adds nothing.
    """
    t = ld.LandingTables.load(spark, folder)
    feed, names = ld.feed_row(t, feed_id), es.image_names(t, feed_id)
    start = dt.date.fromisoformat(first_day)
    ends = F.array(*[F.lit(f"{start + dt.timedelta(k)} 23:59:59.999999") for k in range(days)])
    day = F.size(F.filter(ends, lambda end: end < F.col("ord.commit_ts")))
    events = es.state_events(t, feed_id, until=f"{start + dt.timedelta(days - 1)} 23:59:59.999999")
    last = events.groupBy("key", day.alias("day")).agg(F.max(F.struct("ord", "kind")).alias("last"))
    until = F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    held = last.withColumn("until", until).filter(F.col("last.kind") == st.SET)
    image = held.select("day", "until", es.image_of(feed, F.col("last.ord.line")).alias("image"))
    text = strip_separators(F.col("image")[names.index("balance")])
    amount = F.when(text.rlike(r"\A-?[0-9]+\.[0-9]{2}\z"), text.try_cast("decimal(38,2)"))
    rows = image.select("day", "until", strip_separators(F.col("image")[names.index("branch_code")]).alias("branch_code"), amount.alias("amount"))

    steps = F.array(
        F.struct(F.col("day"), F.lit(1).alias("n"), F.col("amount")),
        F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount"))),
    )
    moves = rows.select("branch_code", F.explode(F.array_compact(steps)).alias("s")).groupBy("branch_code", F.col("s.day").alias("day"))
    net = moves.agg(F.sum("s.n").alias("n"), F.coalesce(F.sum(F.col("s.amount")), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    order = Window.partitionBy("branch_code").orderBy("day")
    totals = net.select(
        "branch_code",
        F.sum("n").over(order).alias("accounts"),
        F.sum("amount").over(order).cast("decimal(38,2)").alias("balance"),
        "day",
        (F.coalesce(F.lead("day").over(order), F.lit(days)) - 1).alias("last_day"),
    )
    each_day = totals.filter("accounts > 0").withColumn("day", F.explode(F.sequence("day", "last_day")))
    return each_day.select(F.date_add(F.lit(start), F.col("day")).alias("day"), "branch_code", "accounts", "balance")


def account_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One document per live account, its current addresses and preferences nested inside.

    A child record whose account has since changed its key goes to the account's
    present key. Children of no live account are left out.
    """
    t = ld.LandingTables.load(spark, folder)
    checkpoint_dir(spark)
    state = es.state_and_moves(t).checkpoint()
    accounts = es.present(t, state, es.ACCT, with_txn=False, with_hash=False).drop(es.CURRENT_TS).checkpoint()
    live = accounts.select(F.col("acct_id").alias("id")).filter(F.col("id").isNotNull())
    moves = state.filter(F.col("move").isNotNull()).select(F.col("key")[0].alias("src"), "move")
    moved = es.resolve_moves(moves).select(F.col("src").alias("id"), F.col("final").alias("owner"))
    moved = moved.join(live, "id", "left_anti").join(live.withColumnRenamed("id", "owner"), "owner", "left_semi")
    owners = live.withColumn("owner", F.col("id")).unionByName(moved).checkpoint()

    def children(feed_id: int, fields: tuple[str, ...], name: str) -> DataFrame:
        state = st.live(es.state_table(es.state_events(t, feed_id)))
        image = state.select(es.image_of(ld.feed_row(t, feed_id), F.col("ord.line")).alias("image"))
        rows = image.select(F.struct(*[F.col("image")[i].alias(f) for i, f in enumerate(fields)]).alias("child"))
        owned = rows.join(owners, F.col("child.acct_id") == F.col("id"))
        return owned.groupBy(F.col("owner").alias("acct_id")).agg(F.sort_array(F.collect_list("child")).alias(name))

    found = accounts
    for feed_id, fields, name in ((ADDR, ADDRESS_FIELDS, "addresses"), (PREF, PREFERENCE_FIELDS, "preferences")):
        found = found.join(children(feed_id, fields, name), "acct_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return found


# Reference SQL (DuckDB) for the same reports.
_CHANGES = f"{{r}} AS (SELECT * FROM {VALID_CHANGE_RECORDS} WHERE feed_id = {{feed}} AND op IN ('I', 'U', 'D'))"
_TXN = "TRY_CAST(" + clean("nullif(cells[2], '')") + " AS BIGINT)"


def _image(start: int, size: int) -> str:
    return "[" + ", ".join(ccell(start + i) for i in range(size)) + "]"


def _state_sql(feed_id: int, keys: int, size: int, where: str = "true") -> str:
    """The live rows of a feed: the cells of their after images, as ``img``."""
    bk, ak = _image(4, keys), _image(4 + size, keys)
    order = "commit_ts DESC, txn DESC NULLS LAST, line DESC"
    return (
        f"(WITH {_CHANGES.format(r='r', feed=feed_id)}, e AS ("
        f"SELECT {ak} AS key, {_image(4 + size, size)} AS img, commit_ts, {_TXN} AS txn, line FROM r WHERE op <> 'D' AND {where} UNION ALL "
        f"SELECT {bk}, NULL, commit_ts, {_TXN}, line FROM r WHERE (op = 'D' OR (op = 'U' AND {bk} IS DISTINCT FROM {ak})) AND {where}) "
        f"SELECT key, img FROM e QUALIFY row_number() OVER (PARTITION BY key ORDER BY {order}) = 1 AND img IS NOT NULL)"
    )


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\p{{Z}}+|\\p{{Z}}+$', '', 'g')"


_FIELDS = ("holder_name", "status", "open_date", "balance", "branch_code")
MISSED_CHANGES_SQL = (
    f"WITH {_CHANGES.format(r='r', feed=1)}, d AS (SELECT DISTINCT op, commit_ts, {_TXN} AS txn, line, {_image(4, 6)} AS b, {_image(10, 6)} AS a FROM r), "
    "e AS (SELECT b[1] AS key, true AS tested, op, commit_ts, txn, line, b, CASE WHEN op = 'U' AND b[1] IS NOT DISTINCT FROM a[1] THEN a END AS held FROM d WHERE op <> 'I' "
    "UNION ALL SELECT a[1], false, op, commit_ts, txn, line, b, a FROM d WHERE op = 'I' OR (op = 'U' AND b[1] IS DISTINCT FROM a[1])), "
    "p AS (SELECT *, lag(held) OVER w AS was, lag(commit_ts) OVER w AS since FROM e WINDOW w AS (PARTITION BY key ORDER BY commit_ts, txn NULLS FIRST, line)), "
    "f AS (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {_strip(f'b[{i}]')} IS DISTINCT FROM {_strip(f'was[{i}]')} THEN '{n}' END" for i, n in enumerate(_FIELDS, 2))
    + "], lambda x: x IS NOT NULL) AS differing FROM p WHERE tested AND was IS NOT NULL) "
    "SELECT key AS acct_id, commit_ts, txn AS txn_id, op, differing, since AS held_since FROM f WHERE len(differing) > 0"
)


def _row_sql(side: str) -> str:
    return f"CASE WHEN {side}.img IS NOT NULL THEN {{" + ", ".join(f"'{n}': {side}.img[{i}]" for i, n in enumerate(_FIELDS, 2)) + "} END"


NET_CHANGES_SQL = (
    "SELECT coalesce(x.key, y.key)[1] AS acct_id, CASE WHEN x.img IS NULL THEN 'I' WHEN y.img IS NULL THEN 'D' ELSE 'U' END AS op, "
    f"{_row_sql('x')} AS before, {_row_sql('y')} AS after "
    + "FROM {} x FULL JOIN {} y ON x.key = y.key WHERE x.img IS DISTINCT FROM y.img".format(
        *[_state_sql(1, 1, 6, f"commit_ts <= '{at} 00:00:00.000000'") for at in ("2026-03-10", "2026-03-17")]
    )
)
DAILY_BRANCH_BALANCES_SQL = " UNION ALL ".join(
    f"SELECT DATE '2026-03-{day:02}' AS day, {_strip('img[6]')} AS branch_code, count(*) AS accounts, CAST(coalesce(sum(CASE WHEN regexp_full_match("
    f"{_strip('img[5]')}, '-?[0-9]+\\.[0-9]{{2}}') THEN CAST({_strip('img[5]')} AS DECIMAL(38, 2)) END), 0) AS DECIMAL(38, 2)) AS balance "
    + "FROM " + _state_sql(1, 1, 6, f"commit_ts <= '2026-03-{day:02} 23:59:59.999999'") + " GROUP BY ALL"
    for day in range(1, 29)
)


def _nested_sql(feed_id: int, fields: tuple[str, ...]) -> str:
    child = "{" + ", ".join(f"'{n}': c.img[{i}]" for i, n in enumerate(fields, 1)) + "}"
    return (
        f"(SELECT o.owner, list({child} ORDER BY c.img[1] NULLS FIRST, c.img[2] NULLS FIRST) AS docs "
        f"FROM {_state_sql(feed_id, 2, len(fields))} c JOIN o ON o.id = c.img[1] GROUP BY o.owner)"
    )


ACCOUNT_DOCUMENTS_SQL = (
    f"WITH a AS (SELECT img FROM {_state_sql(1, 1, 6)}), o AS (SELECT img[1] AS id, img[1] AS owner FROM a WHERE img[1] IS NOT NULL UNION ALL "
    f"SELECT acct_id, final_acct_id FROM ({es.KEY_CHANGE_CHAINS_SQL}) WHERE acct_id NOT IN (SELECT img[1] FROM a WHERE img[1] IS NOT NULL) "
    "AND final_acct_id IN (SELECT img[1] FROM a WHERE img[1] IS NOT NULL)) "
    "SELECT img[1] AS acct_id, " + ", ".join(f"img[{i}] AS {n}" for i, n in enumerate(_FIELDS, 2))
    + ", coalesce(x.docs, []) AS addresses, coalesce(y.docs, []) AS preferences "
    f"FROM a LEFT JOIN {_nested_sql(2, ADDRESS_FIELDS)} x ON x.owner = img[1] LEFT JOIN {_nested_sql(3, PREFERENCE_FIELDS)} y ON y.owner = img[1]"
)
