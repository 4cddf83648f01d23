"""Sets of items that occur together in many groups, and items that follow each other in many groups."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicker._worker import ship_by_value
from wicker.operators.ordering import with_position
from wicker.session import written

ship_by_value(__name__)

# A set of items is finished by one task once the groups that hold it have at most this many items in total.
TASK_ITEMS = 1 << 17
# Groups with more rows than this are thinned out before sequences are sought in them.
BUSY_ROWS = 256


def _masks(lists: list[np.ndarray], min_groups: int) -> dict[int, int]:
    """For each item that enough lists hold, in order, a number whose bit ``k`` says whether list ``k`` does."""
    items = np.concatenate(lists)
    owners = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(items, kind="stable")
    names, first, counts = np.unique(items[order], return_index=True, return_counts=True)
    masks = {}
    for name, at, n in zip(names.tolist(), first.tolist(), counts.tolist()):
        if n >= min_groups:
            bits = np.zeros(len(lists), bool)
            bits[owners[order[at : at + n]]] = True
            masks[name] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    return masks


def _sets_within(lists: list[np.ndarray], last: int, before: int, min_groups: int) -> Iterator[tuple[list[int], int]]:
    """``(items, groups)`` of the closed sets that grow from the one all ``lists`` hold, to which ``last`` was added."""
    work = [(_masks(lists, min_groups), (1 << len(lists)) - 1, last, before)]
    while work:
        masks, every, last, before = work.pop()
        closed = [item for item, mask in masks.items() if mask == every]
        if bisect_left(closed, last) != before:
            continue
        yield closed, every.bit_count()
        firsts: dict[int, int] = {}
        for item, mask in masks.items():
            firsts.setdefault(mask, item)  # items of the same lists come together, so only the first can be added
        for chosen, item in firsts.items():
            if item <= last or chosen == every:
                continue
            before = bisect_left(closed, item)
            earlier = (k for k, mask in masks.items() if k < item and mask & chosen == chosen)
            if next(islice(earlier, before, None), None) is None:
                held = ((k, mask & chosen) for k, mask in masks.items())
                work.append(({k: m for k, m in held if m.bit_count() >= min_groups}, chosen, item, before))


def closed_item_sets(
    members: DataFrame, group: str, item: str, min_groups: int, min_items: int = 1, task_items: int = TASK_ITEMS
) -> DataFrame:
    """``(items, groups)``: every set of items that ``min_groups`` groups hold and to which no item can be added.

    ``members`` has one row per group and item; repeats change nothing. ``items`` is sorted, ``groups`` is the
    number of groups that hold them all. Any smaller set of items that as many groups hold lies within one of
    these sets, so long sets don't come with all their parts.

    Sets grow by one item per round, together with the groups that hold them. What all of these groups hold as
    well joins the set at once. Items are added in one fixed order, the most common first; a set that gains an
    earlier item this way is reached from another set and is dropped, so each comes once (Uno et al., 2004).
    Once the groups of a set have no more than ``task_items`` items in total, one task finds all that grows from it.
    """
    pairs = members.select(F.col(group).alias("g"), F.col(item).alias("name")).dropna().distinct()
    common = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("support")).where(F.col("support") >= min_groups)
    numbered = written(with_position(common, [F.desc("support"), F.col("name")], "item"), "items")
    lists = pairs.join(numbered, "name").groupBy("g").agg(F.collect_list("item").alias("list"))

    def by_item(held: DataFrame) -> DataFrame:
        return held.select("set", "list", F.explode("list").alias("item"))

    def counted(held: DataFrame) -> DataFrame:
        sizes = by_item(held).groupBy("set", "item").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("list")).alias("cells"))
        return sizes.where(F.col("n") >= min_groups)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)))
        for (_, last, before), own in groupby(rows, key=lambda row: row[:3]):
            found = _sets_within([x.values.to_numpy() for *_, x in own], last, before, min_groups)
            while some := list(islice(found, 1000)):
                some = [x for x in some if len(x[0]) >= min_items]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[1] for x in some], pa.int64()), pa.array([x[0] for x in some], pa.list_(pa.int64()))], ["support", "items"]
                )

    # ``held`` has the lists of the groups that hold a set. ``longer`` has the sets with one more item: ``last`` is
    # the item added, and ``before`` earlier items were there already. The first set is empty.
    held = written(lists.select(F.lit(0).cast("bigint").alias("set"), "list"), "held")
    longer = counted(held).withColumn("before", F.lit(0).cast("bigint"))
    found = []
    while True:
        longer = written(longer.withColumn("new", F.monotonically_increasing_id()), "longer_sets")
        holders = by_item(held).join(longer, ["set", "item"])
        small = holders.where(F.col("cells") <= task_items).select("new", F.col("item").alias("last"), "before", "list")
        small = small.repartition("new").sortWithinPartitions("new")
        found.append(written(small.mapInArrow(finish, "support bigint, items array<bigint>"), "closed_sets"))
        sets = longer.where(F.col("cells") > task_items)
        if sets.isEmpty():
            break
        sets = sets.select(F.col("new").alias("set"), F.col("n").alias("support"), F.col("item").alias("last"), "before")
        held = written(holders.where(F.col("cells") > task_items).select(F.col("new").alias("set"), "list"), "held")
        together = written(counted(held).join(sets, "set"), "together")
        closed = (
            together.where(F.col("n") == F.col("support")).groupBy("set", "support", "before")
            .agg(F.collect_list("item").alias("items"), F.count_if(F.col("item") < F.col("last")).alias("earlier"))
            .where(F.col("earlier") == F.col("before")).select("set", "support", "items")
        )
        closed = written(closed, "closed_sets")
        found.append(closed.where(F.size("items") >= min_items).select("support", "items"))
        more = together.where((F.col("n") < F.col("support")) & (F.col("item") > F.col("last"))).select("set", "item", "n", "cells")
        earlier = F.size(F.filter("items", lambda x: x < F.col("item"))).cast("bigint")
        longer = more.join(closed, "set").select("set", "item", "n", "cells", earlier.alias("before"))
    every = written(reduce(DataFrame.unionAll, found).select(F.monotonically_increasing_id().alias("set"), "support", "items"), "found_sets")
    named = every.select("set", "support", F.explode("items").alias("item")).join(numbered.select("item", "name"), "item")
    return named.groupBy("set", "support").agg(F.sort_array(F.collect_list("name")).alias("items")).select("items", F.col("support").alias("groups"))


def _moments_in_use(times: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Which rows of a group can end a sequence of different items, if each item is taken as early as possible."""
    by_item = [np.unique(times[items == item]) for item in np.unique(items)]
    reached = ends = np.unique([own[0] for own in by_item])
    for _ in by_item[1:]:
        places = [(own, np.unique(np.searchsorted(own, ends, "right"))) for own in by_item]
        ends = np.setdiff1d(np.concatenate([own[at[at < len(own)]] for own, at in places]), reached)
        if not len(ends):
            break
        reached = np.union1d(reached, ends)
    return np.isin(times, reached)


def _sequences_from(
    first: str, groups: np.ndarray, times: np.ndarray, items: np.ndarray, min_groups: int
) -> Iterator[tuple[list[str], int]]:
    """``(sequence, groups)`` of the sequences that begin with ``first`` and occur in ``min_groups`` groups."""
    groups = np.unique(groups, return_inverse=True)[1]
    order = np.lexsort((times, groups))
    groups, times, items = groups[order], times[order], items[order]
    new_group = np.append(True, groups[1:] != groups[:-1])
    moments = np.cumsum(new_group | np.append(True, times[1:] != times[:-1]))
    last = np.append(moments[np.flatnonzero(new_group)[1:] - 1], moments[-1])[np.cumsum(new_group) - 1]
    by_item = {item: moments[items == item] for item in np.unique(items).tolist()}
    own = np.flatnonzero(items == first)
    own = own[np.unique(groups[own], return_index=True)[1]]
    work = [([first], moments[own], last[own])]
    while work:
        sequence, ends, limits = work.pop()
        for item, at in by_item.items():
            if item in sequence:
                continue
            place = np.searchsorted(at, ends, "right")
            follow = at[np.minimum(place, len(at) - 1)]
            held = (place < len(at)) & (follow <= limits)
            count = int(np.count_nonzero(held))
            if count >= min_groups:
                yield [*sequence, item], count
                work.append(([*sequence, item], follow[held], limits[held]))


def ordered_patterns(
    events: DataFrame, owner: str, group: str, item: str, time: str, min_groups: int, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """``(owner, items, groups)``: sequences of two or more different items that recur in an owner's groups.

    A sequence occurs in a group that has its items in this order, each later than the one before; others may lie
    between. ``groups`` is the number of the owner's groups in which it occurs, ``min_groups`` at least.

    A group is known by the earliest moment at which a sequence can end in it, since whatever can follow any
    occurrence can follow that one. Groups of more than ``busy_rows`` rows first lose the rows that are no such
    moment for any sequence. One task then finds all sequences of an owner that begin with the same item.
    """
    place = ["owner", "grp"]
    named = events.select(
        F.col(owner).alias("owner"), F.col(group).alias("grp"), F.col(item).alias("item"), F.col(time).alias("t")
    ).dropna().distinct()
    recurring = named.groupBy("owner", "item").agg(F.count_distinct("grp").alias("n")).where(F.col("n") >= min_groups)
    named = written(named.join(recurring.drop("n"), ["owner", "item"]), "events")
    sizes = named.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"), F.min("item").alias("least"), F.max("item").alias("most"))
    named = named.join(sizes.where(F.col("least") < F.col("most")).select(*place, "rows"), place)

    def thin(rows: pa.Table) -> pa.Table:
        return rows.filter(pa.array(_moments_in_use(rows["t"].to_numpy(), rows["item"].to_numpy())))

    columns = named.select(*place, "item", "t")
    busy = columns.where(F.col("rows") > busy_rows).groupBy(*place).applyInArrow(thin, columns.schema)
    named = written(columns.where(F.col("rows") <= busy_rows).unionByName(busy), "events")

    begun = named.groupBy(*place, F.col("item").alias("first")).agg(F.min("t").alias("begin"))
    after = begun.join(named, place).where((F.col("t") > F.col("begin")) | (F.col("item") == F.col("first")))
    after = after.select("owner", "first", "grp", "item", "t")

    def find(rows: pa.Table) -> pa.Table:
        columns = (rows[name].to_numpy() for name in ("grp", "t", "item"))
        found = list(_sequences_from(rows["first"][0].as_py(), *columns, min_groups))
        return pa.table({
            "owner": pa.array([rows["owner"][0].as_py()] * len(found), pa.string()),
            "items": pa.array([x for x, _ in found], pa.list_(pa.string())),
            "groups": pa.array([n for _, n in found], pa.int64()),
        })

    found = after.groupBy("owner", "first").applyInArrow(find, "owner string, items array<string>, groups bigint")
    return found.select(F.col("owner").alias(owner), "items", "groups")
