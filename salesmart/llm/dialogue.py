"""Repair of conversations whose turns were lost, emptied, cut, repeated or given the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Rows are kept (cost 0), given the user or assistant role (2) or deleted (3), and empty user or
assistant turns are inserted (2). Blank and repeated rows must go; a row that ends without ``.``, ``!``
or ``?`` costs 1 more if it stays. Among the cheapest repairs the one wins whose audit, the initials of
its edits in order, comes first in code-point order.

The repair is the lightest derivation of a weighted hypergraph. An item is a stretch of rows with the
role before and the role after it; a deduction joins two neighbouring stretches, adding their costs and
joining their audits. Items leave the agenda by (cost, length, audit). A deduction is never lighter than
what it joins, so an item is final when it leaves, and the search ends with the whole conversation.

Long conversations are cut into blocks that are solved apart; their items are the leaves of a last
search. Only an audit, one letter a row, is ever gathered for a whole conversation. The digest of a
conversation reads its rows in order and keeps one batch of them.

Rows of one turn are ordered by role and text; rows without a turn come first. A null role or text counts
as one space. A null conversation id is a conversation of its own. Roles count by their first letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.common import SPACE, stored

#: The role before and after a row: none yet, system, user or assistant.
STARTS = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
SOUND, CUT, GONE = ".", "~", "x"
#: Rows that are solved together.
BLOCK_ROWS = 4096

#: For the role before and after a stretch: its least cost and audit.
Items = dict[tuple[str, str], tuple[int, str]]


def _least(found: list[tuple[str, str, int, str]]) -> Items:
    items: Items = {}
    for start, end, cost, audit in found:
        items[start, end] = min(items.get((start, end), (cost, audit)), (cost, audit))
    return items


def _inserted() -> Items:
    """Turns inserted at one place. Two take any role to any that can follow; more only add to the cost."""
    found = [(s, s, 0, "") for s in STARTS]
    for start in STARTS:
        end, audit = start, ""
        for _ in range(2):
            end, audit = FOLLOWS[end][-1], audit + INSERT[0]
            found.append((start, end, INSERT[1] * len(audit), audit))
    return _least(found)


INSERTED = _inserted()


@lru_cache(maxsize=64)
def row_items(initial: str, mark: str) -> Items:
    """A row together with the turns inserted before it."""
    edits = [(s, s, DELETE[1], DELETE[0]) for s in STARTS]
    if mark != GONE:
        more = int(mark == CUT)
        edits += [(s, initial, KEEP[1] + more, KEEP[0]) for s in STARTS if initial in FOLLOWS[s]]
        edits += [(s, FOLLOWS[s][-1], REROLE[1] + more, REROLE[0]) for s in STARTS]
    return _least([(s, end, cost + more, audit + edit) for (s, at), (cost, audit) in INSERTED.items()
                   for start, end, more, edit in edits if start == at])


def lightest(parts: list[Items], ends: tuple[str, ...] = ()) -> Items:
    """The items of all parts joined in order. With ``ends``, only the lightest that leads there from the
    start of a conversation."""
    widths = [len(parts)]
    while widths[-1] > 1:
        widths.append((widths[-1] + 1) // 2)
    agenda = [(cost, 1, audit, 0, place, *item) for place, part in enumerate(parts) for item, (cost, audit) in part.items()]
    heapify(agenda)
    final: dict[tuple[int, int], dict] = {}
    while agenda:
        cost, length, audit, level, place, start, end = heappop(agenda)
        known = final.setdefault((level, place), {})
        if (start, end) in known:
            continue
        known[start, end] = (cost, length, audit)
        if level == len(widths) - 1:
            if start == "" and end in ends:
                return {(start, end): (cost, audit)}
            continue
        beside = place ^ 1
        if beside == widths[level]:  # the last of an odd number goes up alone
            heappush(agenda, (cost, length, audit, level + 1, place // 2, start, end))
        for (first, last), (more, longer, other) in final.get((level, beside), {}).items():
            if place < beside and end == first:
                heappush(agenda, (cost + more, length + longer, audit + other, level + 1, place // 2, start, last))
            elif place > beside and last == start:
                heappush(agenda, (cost + more, length + longer, other + audit, level + 1, place // 2, first, end))
    return {item: (cost, audit) for item, (cost, _, audit) in final.get((len(widths) - 1, 0), {}).items()}


@lru_cache(maxsize=20_000)
def block_items(codes: str) -> list[str]:
    """The items of a block as text. ``codes`` holds two characters a row: the role's initial and a mark."""
    found = lightest([row_items(*codes[i:i + 2]) for i in range(0, len(codes), 2)])
    return [f"{start or '-'}{end or '-'}{cost} {audit}" for (start, end), (cost, audit) in found.items()]


def _read_items(texts) -> Items:
    items = {}
    for text in texts:
        cost, audit = text[2:].split(" ", 1)
        items[text[0].strip("-"), text[1].strip("-")] = (int(cost), audit)
    return items


def row_edits(codes: str, audit: str) -> list[str]:
    """For each row its edits, two characters each: the edit and the initial of the role it leaves.
    Inserted turns stand with the row after them, the last ones with the last row."""
    edits, role, row = [], "", ""
    for edit in audit:
        if edit == KEEP[0]:
            role = codes[2 * len(edits)]
        elif edit != DELETE[0]:
            role = FOLLOWS[role][-1]
        row += edit + (role or "-")
        if edit != INSERT[0]:
            edits.append(row)
            row = ""
    return edits[:-1] + [edits[-1] + row]


SOLVED = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                       T.StructField("illegal", T.LongType()), T.StructField("edits", T.ArrayType(T.StringType()))])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _solved_blocks(codes: pd.Series) -> pd.Series:
    return codes.map(block_items)


@F.pandas_udf(SOLVED)
def _solved(blocks: pd.Series) -> pd.DataFrame:
    rows = []
    for parts in blocks:
        codes = "".join(p["codes"] for p in parts)
        (cost, audit), = lightest([*(_read_items(p["items"]) for p in parts), INSERTED], SOUND_ENDS).values()
        illegal = sum(codes[i] + codes[i + 2] not in ("su", "ua", "au") for i in range(0, len(codes) - 2, 2))
        rows.append((cost, audit, illegal, row_edits(codes, audit)))
    return pd.DataFrame(rows, columns=["cost", "audit", "illegal", "edits"])


def _faults(rows: DataFrame) -> DataFrame:
    """Adds ``fault``: blank, duplicate, truncated or null, the first that applies."""
    # The first place of each role and text. Places are unique, so no key of the join is common.
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("first")))
    fault = (F.when(~F.col("text").rlike(rf"[^{SPACE}]"), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return rows.join(first, "place", "left").withColumn("fault", fault).drop("first")


def _codes() -> Column:
    initial = F.substring("role", 1, 1)
    mark = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT).otherwise(GONE)
    return F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), mark)


def repair(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: a report, and the repaired turns.

    The report has one row for each conversation: ``conv_id``, ``gaps`` (turn numbers that are missing),
    ``blank``, ``duplicate`` and ``truncated`` (rows by their first fault), ``illegal`` (neighbouring roles
    that cannot follow each other), ``cost`` and ``audit``. The repaired turns have ``conv_id, place, step,
    turn, role, text`` and are ordered by place and step; an inserted turn has no number."""
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                                space(role_col).alias("role"), space(text_col).alias("text"))
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "text"]
    # The last key only lets equal rows lie in several ranges.
    ranged = (rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order, "copy")
              .sortWithinPartitions("conv_id", "turn", "role", "text").drop("copy"))
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "turns")
    faults = stored(_faults(placed).select("conv_id", "turn", "place", "fault", _codes().alias("code")), "faults")

    row = F.struct("place", "code")
    codes = F.concat_ws("", F.transform("rows", lambda r: r["code"]))
    blocks = (faults.groupBy("conv_id", F.floor(F.col("place") / BLOCK_ROWS)).agg(F.sort_array(F.collect_list(row)).alias("rows"))
              .select("conv_id", F.col("rows")[0]["place"].alias("place"), codes.alias("codes"))
              .withColumn("items", _solved_blocks("codes")))
    solved = stored(blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "codes", "items"))).alias("blocks"))
                    .withColumn("solved", _solved("blocks"))
                    .select("conv_id", "solved.*", F.transform("blocks", lambda b: F.struct(
                        b["place"].alias("place"), (F.length(b["codes"]) / 2).cast("int").alias("rows"))).alias("blocks")), "repairs")

    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    facts = faults.groupBy("conv_id").agg(gaps, count("blank"), count("duplicate"), count("truncated"))
    report = (facts.unionByName(solved.select("conv_id", "illegal", "cost", "audit"), allowMissingColumns=True).groupBy("conv_id")
              .agg(*[F.max(c).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")]))

    # Rows of a block have neighbouring places, so an edit finds its row by number.
    places = F.flatten(F.transform("blocks", lambda b: F.sequence(b["place"], b["place"] + b["rows"] - 1)))
    edits = (solved.select(F.explode(F.arrays_zip(places.alias("place"), "edits")).alias("e"))
             .select("e.place", F.posexplode(F.regexp_extract_all("e.edits", F.lit(".."), F.lit(0))).alias("step", "edit"))
             .where(~F.col("edit").startswith(DELETE[0])))
    made, kept = F.col("edit").startswith(INSERT[0]), F.col("edit").startswith(KEEP[0])
    new_role = F.when(F.col("edit").endswith("u"), "user").otherwise("assistant")
    turns = placed.join(edits, "place").select(
        "conv_id", "place", "step", F.when(~made, F.col("turn")).alias("turn"),
        F.when(kept, F.col("role")).otherwise(new_role).alias("role"), F.when(made, "").otherwise(F.col("text")).alias("text"))
    return report, turns


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, line in zip(batch["conv_id"], batch["line"]):
            if digest is None or conv_id != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the repaired turns, written as ``role:text`` and joined by newlines. A task
    reads the turns of a conversation in order, a batch at a time. Conversation ids come as text."""
    lines = turns.select(F.coalesce(F.concat(F.lit("+"), F.col("conv_id").cast("string")), F.lit("-")).alias("conv_id"),
                         "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return (ordered.select("conv_id", "line").mapInPandas(_digests, "conv_id string, sha256 string")
            .select(F.when(F.col("conv_id") != "-", F.substring("conv_id", 2, 2**31 - 1)).alias("conv_id"), "sha256"))
