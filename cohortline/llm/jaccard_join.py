"""Groups of near-duplicate texts: an exact similarity join on sets of word n-grams.

Two texts are linked when the Jaccard similarity of their sets of distinct word n-grams ("tokens") reaches a
threshold. Comparing all texts is out of the question, so each one is indexed under a few signatures, chosen so
that linked texts always share one:

- Tokens have one order for all texts, rare ones first. Linked texts share a token within the first few of each,
  the *prefix*. Rare tokens are indexed singly.
- A prefix that runs on into frequent tokens (phrases that many texts share, large groups of copies) is extended
  over all of them. They are dealt into so many classes that linked texts must agree on all tokens of some class,
  and each class is indexed by that *combination* of about four tokens, which few unrelated texts share.

Texts that meet under a signature are verified on their whole sets. Large groups aren't compared pair by pair:
texts are first compared with their neighbours in an arbitrary order under each signature, which connects most
true groups. Only texts that are still apart, though they share a signature, are then compared with each other.

- NULL and empty texts have no token and are linked with nothing.
- Texts with equal sets are linked. Rows that repeat a ``doc_id`` are grouped each by its own text.
- A NULL ``doc_id`` gets a NULL ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.llm.texts import Counts, aside, find_words, mix, per_text, shingles, steps
from cohortline.llm.vocabulary import MAX_DISTINCT, most_frequent
from cohortline.operators.components import connected_components
from cohortline.session import bound_batches
from cohortline.sources.scratch import Scratch
from cohortline.sources.tables import read_table

#: At most so many frequent tokens are shipped to the tasks. Which tokens count as frequent changes only the work
#: done, never the result.
MAX_FREQUENT = 200_000
#: A token counts as frequent from so many texts on.
FREQUENT_TEXTS = 25
#: A set's profile counts its tokens in so many bins.
BINS = 256
#: Under one signature, so many sets are compared with as many others at a time.
BLOCK = 1000


@dataclass(frozen=True)
class Similarity:
    """Which texts are linked: n-grams of ``words`` words, and at least ``percent`` % Jaccard similarity."""

    words: int = 5
    percent: int = 80


@dataclass
class Sets:
    """The distinct tokens of some texts, in rising order within each: text i has ``first[i]`` to ``first[i + 1]``."""

    tokens: np.ndarray
    first: np.ndarray

    @property
    def ids(self) -> np.ndarray:
        """A number for each text that equal sets have in common."""
        sizes = np.diff(self.first).astype(np.uint64)
        return mix(per_text(mix(self.tokens), self.first) + sizes).view(np.int64)


def token_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Sets:
    tokens, runs = shingles(find_words(data, offsets, fold_case=True), words)
    text = np.repeat(np.arange(len(runs), dtype=np.uint32), runs)
    order = np.argsort(tokens)
    order = order[np.argsort(text[order], kind="stable")]
    tokens, text = tokens[order], text[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return Sets(tokens[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=len(runs)))]))


def profiles(sets: Sets) -> np.ndarray:
    """How many tokens of each set fall in each bin, 255 standing for that many or more."""
    text = np.repeat(np.arange(len(sets.first) - 1), np.diff(sets.first))
    bins = (sets.tokens >> np.uint64(56)).astype(np.int64)
    counts = np.bincount(text * BINS + bins, minlength=(len(sets.first) - 1) * BINS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, BINS)


def _may_miss(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens of a set may be missing from one that it is linked with."""
    return sizes - -(-percent * sizes // 100)


def _rank(chosen: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many chosen tokens stand before each token of its text."""
    before = np.zeros(len(chosen) + 1, np.int64)
    np.cumsum(chosen, out=before[1:])
    return before[:-1] - np.repeat(before[first[:-1]], np.diff(first))


def frequent_tokens(docs: DataFrame, how: Similarity, scratch: Scratch) -> np.ndarray:
    """Tokens that stand near the beginning of many texts' sets, in rising order.

    Only these can crowd the index. Twice the length of a prefix is counted, as prefixes grow by what is frequent.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table() -> pa.RecordBatch:
            tokens, n = counts.result()
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(n)], names=["part", "n"])

        counts = Counts()
        for batch in batches:
            for _, _, data, offsets in steps(batch.column(0)):
                sets = token_sets(data, offsets, how.words)
                sizes = np.diff(sets.first)
                place = _rank(np.ones(len(sets.tokens), bool), sets.first)
                counts.add(sets.tokens[place < np.repeat(2 * (_may_miss(sizes, how.percent) + 1), sizes)])
                if counts.size > MAX_DISTINCT:
                    yield table()
                    counts = Counts()
        yield table()

    counted = docs.select("text").mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return most_frequent(scratch.keep(counted.where(F.col("n") >= FREQUENT_TEXTS)), [], MAX_FREQUENT)["part"]


def _level(sizes: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(1.25)).astype(np.int64)


def signatures(sets: Sets, frequent: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each signature, and the text that it belongs to, in the order of texts."""
    sizes = np.diff(sets.first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    at = np.minimum(np.searchsorted(frequent, sets.tokens), max(len(frequent) - 1, 0))
    common = frequent[at] == sets.tokens if len(frequent) else np.zeros(len(text), bool)
    absent = _may_miss(sizes, percent)

    rare = ~common
    rank = _rank(rare, sets.first)
    n_rare = per_text(rare, sets.first)
    single = rare & (rank <= absent[text])
    found, owner = [mix(sets.tokens[single])], [text[single]]

    extended = (n_rare <= absent) & (n_rare < sizes)
    pool = np.flatnonzero(common & extended[text])
    largest = 100 * sizes // percent  # of the texts that one can be linked with
    short = np.zeros(len(sizes), bool)
    for up in range(int((_level(largest) - _level(sizes)).max(initial=0)) + 1):
        level = _level(sizes) + up
        mine = pool[level[text[pool]] <= _level(largest)[text[pool]]]
        if not len(mine):
            continue
        top = (1.25 ** (level + 1)).astype(np.int64) + 1  # no text of the level is larger
        differing = (sizes + np.minimum(top, largest)) * (100 - percent) // (100 + percent)
        classes = 9 * (2 * top * (100 - percent) // (100 + percent)) // 8 + 2
        owner_of, token = text[mine], sets.tokens[mine]
        label = (mix(token + np.uint64(7)) >> np.uint64(1)).astype(np.int64) % classes[owner_of]
        group = np.lexsort((label, owner_of))
        owner_of, label, token = owner_of[group], label[group], token[group]
        heads = np.flatnonzero(np.concatenate([[True], (label[1:] != label[:-1]) | (owner_of[1:] != owner_of[:-1])]))
        combined = np.add.reduceat(mix(token), heads)
        place = (level[owner_of[heads]] * 2**40 + label[heads] + 1).astype(np.uint64)
        found.append(mix(combined ^ mix(place)))
        owner.append(owner_of[heads])
        filled = np.bincount(owner_of[heads], minlength=len(sizes))
        short |= extended & (level <= _level(largest)) & (filled <= differing - n_rare)
    # Too few filled classes for the guarantee, as in very short texts: such texts find each other by single tokens.
    rank = _rank(common, sets.first)
    single = common & short[text] & (rank + n_rare[text] <= absent[text])
    found.append(mix(sets.tokens[single]))
    owner.append(text[single])
    owner_all = np.concatenate(owner)
    order = np.argsort(owner_all, kind="stable")
    return np.concatenate(found)[order], owner_all[order]


def index(docs: DataFrame, frequent: np.ndarray, how: Similarity) -> DataFrame:
    """Each document's set (``set_id``, NULL if empty; ``n_shingles``) with its signatures.

    A task lists the signatures of equal sets once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.int64)
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(1)):
                sets = token_sets(data, offsets, how.words)
                sizes, ids = np.diff(sets.first), sets.ids
                found, owner = signatures(sets, shared.value, how.percent)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= ~np.isin(ids, seen)
                seen = np.concatenate([seen, ids[new]])
                listed = new[owner]
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[listed], minlength=len(ids)))])
                profile = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(BINS), len(ids), [None, pa.py_buffer(profiles(sets).tobytes())]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.array(sizes), pa.array(ids, mask=sizes == 0), profile,
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found[listed].view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_id", "profile", "signatures"])

    return docs.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_id long, profile binary, signatures array<long>")


def _neighbours(percent: int):
    """Reads rows (signature, set, size) sorted by signature. Gives each pair of neighbours whose sizes allow a link,
    and, with a NULL partner, each set under a signature that more than two share."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            new = np.ones(rows.shape[1], bool)  # several tasks may have listed the same set
            new[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(0)
            signature, sets, size = rows = rows[:, new]
            fresh = np.arange(len(signature)) >= last.shape[1]
            second, third = np.zeros((2, len(signature)), bool)
            second[1:] = signature[1:] == signature[:-1]
            third[2:] = signature[2:] == signature[:-2]
            at = np.flatnonzero(second & fresh)
            a, b = size[at - 1], size[at]
            at = at[100 * np.minimum(a, b) >= percent * np.maximum(a, b)]
            member = np.flatnonzero(third & fresh)
            opens = member[~third[member - 1]]
            member = np.concatenate([member, opens - 1, opens - 2])
            partner = np.concatenate([sets[at - 1], np.zeros(len(member), np.int64)])
            of = np.concatenate([at, member])
            yield pa.RecordBatch.from_arrays(
                [pa.array(signature[of]), pa.array(sets[of]), pa.array(size[of]),
                 pa.array(partner, mask=np.arange(len(of)) >= len(at))], names=["signature", "a", "size", "b"])
            last = rows[:, -3:]

    return walk


def _bound(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether profiles allow a link: sets can't share more tokens of a bin than either has there."""
    both = np.minimum(one, other).sum(1, dtype=np.int64)
    return (100 * both >= percent * (sizes - both)) | ((one == 255) & (other == 255)).any(1)


def _may_match(pairs: DataFrame, holders: DataFrame, percent: int) -> DataFrame:
    """The pairs whose profiles allow a link."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (_stack(c) for c in batch.columns[2:4])
            sizes = sum(c.to_numpy() for c in batch.columns[4:])
            yield batch.select([0, 1]).filter(pa.array(_bound(one, other, sizes, percent)))

    sets = holders.select("set_id", "profile", "n_shingles")
    return (pairs.join(sets.toDF("a", "one", "size"), "a").join(sets.toDF("b", "other", "other_size"), "b")
            .select("a", "b", "one", "other", "size", "other_size").mapInArrow(bound, "a long, b long"))


def _stack(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each cell (``signature``, ``low``, ``high``) together, from rows that are sorted by these."""
    kept: list[pa.RecordBatch] = []

    def whole() -> pa.RecordBatch:
        return pa.Table.from_batches(kept).combine_chunks().to_batches()[0]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([c.to_numpy() for c in batch.columns[:3]])
        heads = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
        for i, j in zip(heads[:-1], heads[1:]):
            if kept and any(kept[0].column(k)[0].as_py() != keys[k, i] for k in range(3)):
                yield whole()
                kept = []
            kept.append(batch.slice(i, j - i))
    if kept:
        yield whole()


def _deal(placed: DataFrame) -> DataFrame:
    """The rows of each ``signature``, split into blocks of about ``BLOCK``, with each two blocks in one cell.

    ``members`` says how many rows share the signature. No cell holds a whole large group.
    """
    blocks = F.floor(F.col("members") / BLOCK + 1).cast("int")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    return (placed.withColumn("blocks", blocks).withColumn("block", block)
            .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner")))


def _by_cell(dealt: DataFrame, *columns: str) -> DataFrame:
    return (dealt.select("signature", "low", "high", "block", "set_id", "root", *columns)
            .repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high"))


def _likely(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all sets of a signature that may be linked, by size and profile, though they
    are of different components (``root``) so far. There are fewer of them than sets in a cell."""
    def chain(cell: pa.RecordBatch) -> list[tuple[int, int]]:
        low, high, block, ids, root, size = (c.to_numpy() for c in cell.columns[1:7])
        profile, joined, found = _stack(cell.column(7)), np.arange(len(ids)), []
        right = np.flatnonzero(block == high)
        for i in np.flatnonzero(block == low):
            may = right[(root[right] != root[i]) & (joined[right] != joined[i])]
            may = may[100 * np.minimum(size[i], size[may]) >= percent * np.maximum(size[i], size[may])]
            may = may[_bound(profile[i][None], profile[may], size[i] + size[may], percent)]
            for j in may:
                if joined[i] != joined[j]:
                    found.append((ids[i], ids[j]))
                    joined[joined == joined[j]] = joined[i]
        return found

    return _by_cell(_deal(placed), "n_shingles", "profile").mapInArrow(_links_of_cells(chain), "a long, b long")


def _links_of_cells(find_links):
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            links = np.array(find_links(cell), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return walk


def _connect(placed: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """Links (``a``, ``b``) between the sets of each cell, as few as connect all that are linked there.

    Sets are verified on all their tokens, but only while nothing else connects them, so a group of copies gives no
    more links than it has members.
    """
    def compare(cell: pa.RecordBatch) -> list[tuple[int, int]]:
        low, high, block, ids, root = (c.to_numpy() for c in cell.columns[1:6])
        parts = [(token_sets(data, offsets, how.words)) for _, _, data, offsets in steps(cell.column(6))]
        tokens = [p.tokens[a:b] for p in parts for a, b in zip(p.first[:-1], p.first[1:])]
        # Another text under a repeated doc_id is none of the set's.
        true = np.concatenate([p.ids for p in parts]) == ids
        profile, size = np.concatenate([profiles(p) for p in parts]), np.array([len(t) for t in tokens])
        root, found = root.copy(), []
        right = np.flatnonzero((block == high) & true)
        for i in np.flatnonzero((block == low) & true):
            may = right[(root[right] != root[i]) & ((low[0] != high[0]) | (right > i))]
            may = may[100 * np.minimum(size[i], size[may]) >= how.percent * np.maximum(size[i], size[may])]
            may = may[_bound(profile[i][None], profile[may], size[i] + size[may], how.percent)]
            for j in may:
                if root[i] != root[j]:
                    at = np.minimum(np.searchsorted(tokens[i], tokens[j]), size[i] - 1)
                    both = int((tokens[i][at] == tokens[j]).sum())
                    if 100 * both >= how.percent * (size[i] + size[j] - both):
                        found.append((ids[i], ids[j]))
                        root[root == root[j]] = root[i]
        return found

    return _by_cell(_deal(placed).join(texts, "set_id"), "text").mapInArrow(_links_of_cells(compare), "a long, b long")


def _verify(pairs: DataFrame, texts: DataFrame, how: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar enough; ``texts`` has a text for each set."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own = None, np.empty(0, np.uint64)
        for batch in batches:
            for i, j, data, offsets in steps(batch.column(2)):
                sets = token_sets(data, offsets, how.words)
                left, right, linked = batch.column(0)[i:j].to_pylist(), batch.column(1)[i:j].to_pylist(), []
                for k, (a, b, found) in enumerate(zip(left, right, sets.ids.tolist(), strict=True)):
                    if found != (a if b is None else b):
                        continue  # another text under a repeated doc_id
                    tokens = sets.tokens[sets.first[k]:sets.first[k + 1]]
                    if b is None:
                        current, own = a, tokens
                    elif a == current and len(own):
                        at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
                        both = int((own[at] == tokens).sum())
                        if 100 * both >= how.percent * (len(own) + len(tokens) - both):
                            linked.append(k)
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for k in linked], pa.int64()) for x in (left, right)],
                                                 names=["a", "b"])

    partners = pairs.join(texts, pairs.b == texts.set_id).select("a", "b", "text")
    own = texts.join(pairs.select("a").distinct(), F.col("a") == texts.set_id, "left_semi").selectExpr(
        "set_id AS a", "CAST(NULL AS LONG) AS b", "text")
    return (own.union(partners).repartition("a").sortWithinPartitions("a", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def group(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links connect the document with."""
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    result = Scratch(spark)
    with Scratch(spark) as scratch:
        indexed = scratch.keep(index(docs, frequent_tokens(docs, how, scratch), how))
        listed = indexed.select(F.explode("signatures").alias("signature"), "set_id", "n_shingles")
        met = scratch.keep(listed.repartition("signature")
                           .sortWithinPartitions("signature", F.xxhash64("signature", "set_id"), "set_id")
                           .mapInArrow(_neighbours(how.percent), "signature long, a long, size long, b long"))
        near = scratch.keep(met.where("b IS NOT NULL")
                            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        crowds = met.where("b IS NULL").select("signature", F.col("a").alias("set_id"), "size")

        least = indexed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
        involved = near.select("a").union(near.select("b")).union(crowds.select("set_id")).distinct()
        holders = scratch.keep(indexed.join(least, ["set_id"]).where("doc_id = least").dropDuplicates(["set_id"])
                               .join(involved, F.col("set_id") == F.col("a"), "left_semi")
                               .select("set_id", "doc_id", "n_shingles", "profile"))

        def texts_of(sets: DataFrame) -> DataFrame:
            needed = holders.join(sets.distinct(), "set_id", "left_semi").select("set_id", F.col("doc_id").alias("holder"))
            return scratch.keep(docs.join(needed, docs.doc_id == needed.holder).select("set_id", "text"))

        near = scratch.keep(_may_match(near, holders, how.percent))
        links = scratch.keep(_verify(near, texts_of(near.select(F.col("a").alias("set_id")).union(near.select("b"))), how))
        joined = connected_components(links, scratch)

        # Under each signature, only sets that are not connected yet are left to compare.
        placed = crowds.join(joined, crowds.set_id == joined.node, "left").select(
            "signature", "set_id", F.coalesce("root", "set_id").alias("root"))
        apart = placed.groupBy("signature").agg(F.min("root").alias("least"), F.max("root").alias("most"),
                                                F.count("*").alias("members")).where("least < most")
        placed = (placed.join(apart.select("signature", "members"), "signature")
                  .join(holders.select("set_id", "n_shingles", "profile"), "set_id"))
        # A set may meet the same others under many signatures, so its text is compared once within all that it may
        # be linked with, directly or through others.
        likely = connected_components(scratch.keep(_likely(placed, how.percent)), scratch)
        crowds = likely.join(likely.groupBy("root").agg(F.count("*").alias("members")), "root").select(
            F.col("root").alias("signature"), "members", F.col("node").alias("set_id"))
        crowds = scratch.keep(crowds.join(joined, crowds.set_id == joined.node, "left").select(
            "signature", "members", "set_id", F.coalesce("root", "set_id").alias("root")))
        more = scratch.keep(_connect(crowds, texts_of(crowds.select("set_id")), how))
        joined = connected_components(links.union(more), scratch)

        rooted = least.join(joined, least.set_id == joined.node, "left").select(
            "set_id", "least", F.coalesce("root", "set_id").alias("root"))
        components = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root")
        return result.keep(indexed.join(components.select("set_id", "component"), "set_id", "left").select(
            "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
            .alias("component_id")))


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of ``documents`` that share at least 85 % of their distinct four-word shingles."""
    return group(read_table(spark, base_dir, "documents"), Similarity(words=4, percent=85))


def drop_near_duplicates(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``docs`` without the rows of each group but one, that of the smallest ``doc_id``; a NULL one comes last.

    Each row counts for itself, also if its ``doc_id`` is repeated or NULL.
    """
    rows, columns = aside(docs)
    order = F.struct(F.col("row.doc_id").isNull(), F.col("row.doc_id"))
    rows = Scratch(docs.sparkSession).keep(rows.withColumn("key", F.monotonically_increasing_id()).withColumn("order", order))
    grouped = group(rows.select(F.col("key").alias("doc_id"), "text"), how).select(F.col("doc_id").alias("key"), "component_id")
    crowded = grouped.groupBy("component_id").count().where("count > 1").select("component_id")
    members = grouped.join(crowded, "component_id").join(rows.select("key", "order"), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("order", "key")).alias("first"))
    losers = members.join(first, "component_id").where("key <> first.key").select("key")
    return rows.join(losers, "key", "left_anti").select(*columns)
