"""Documents whose sets of word shingles overlap, found along chosen paths.

Comparing all pairs of documents is out of reach, so candidates are gathered
in trees. At a node each document goes down the branches named by two
selected minwise tokens: the smallest of its shingles under two random orders.
Two documents choose the same branch with a chance equal to the similarity of
their sets, so similar ones meet again and again while others part.

* A small node is compared exhaustively, by short signatures.
* A crowded node is first compared with one of its members. Documents close
  to that one are linked with all that could be similar to them and leave;
  the others branch again.
* There are as many independent trees as it takes to miss a pair at the limit
  with a chance of at most one in 10,000: three at the usual 85 percent.
* The lower the limit, the more branches a document takes at a crowded node,
  since similar ones part more often. So that large groups of loosely similar
  documents don't multiply there, a node where few are unlike its member is
  not divided: these few are compared with all others.

Signatures only say which documents may belong together. Each such group is
then read once, and a link holds if the full sets confirm it. Documents with
equal sets count as one from the start, so copies cost nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.components import connected_components, star_links
from tablelens.llm.frequent_keys import join_lookup
from tablelens.operators.sizing import checked_broadcast
from tablelens.sources.store import work_root, write_fresh

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Random orders of the shingles; a signature has one byte for each.
ORDERS = 128
#: Documents of a node that are compared exhaustively.
CROWD = 4096
#: Branchings after which the documents of a node are taken for one group.
DEPTH = 6
#: Shingles of the documents that are confirmed together in one task.
TOGETHER = 1 << 21

_FACTORS = np.random.default_rng(7).integers(0, 2**63, ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trees_needed(percent: int) -> int:
    """Trees, each with two branches at its root, that miss a pair of similarity
    ``percent`` with a chance of at most one in 10,000."""
    return 1 if percent >= 100 else ceil(log(1e-4) / log(1 - percent / 100) / 2)


def branches_needed(percent: int) -> int:
    """Branches that a document takes at a crowded node, so that a pair of
    similarity ``percent`` parts there with a chance of at most one in 40."""
    return 2 if percent >= 100 else max(2, ceil(log(1 / 40) / log(1 - percent / 100)))


def shingle_set(text: str | None, shingle: int = 5, word: re.Pattern[bytes] = _WORD) -> np.ndarray:
    """Sorted 64-bit hashes of the different lower-cased word shingles of ``text``.

    A text with fewer words than a shingle has one, all its words; one
    without words has none.
    """
    words = word.findall((text or "").encode("utf-8", "replace").translate(_LOWER))
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(b" ".join(r), 42) for r in runs), np.uint64))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the random orders."""
    least = np.full(ORDERS, 2**64 - 1, np.uint64)
    for first in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[first : first + 4096, None] * _FACTORS).min(axis=0), out=least)
    return least


def described(text: Column, shingle: int = 5, trees: int = 3, word: re.Pattern[bytes] = _WORD) -> Column:
    """struct(n_shingles, digest, tokens, signature) of a text's shingle set:
    its size, a digest of all of it, and what the trees need of it."""

    @F.arrow_udf("n_shingles long, digest string, tokens array<long>, signature binary")
    def describe(texts: pa.Array) -> pa.Array:
        n, digests, tokens, signatures = [], [], [], []
        for t in texts:
            hashes = shingle_set(t.as_py(), shingle, word)
            least = minwise(hashes)
            n.append(len(hashes))
            digests.append(xxhash.xxh3_128_hexdigest(hashes.tobytes()))
            tokens.append(least[: 2 * trees].view(np.int64))
            signatures.append((least >> np.uint64(32)).astype(np.uint8).tobytes())
        columns = pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(tokens, pa.list_(pa.int64())), pa.array(signatures, pa.binary())
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "tokens", "signature"])

    return describe(text)


def _least_agreement(percent: int) -> int:
    """Equal signature bytes that sets at the limit reach, but for one pair in some 50,000."""
    share = percent / 100
    return int(ORDERS * share - 4.2 * (ORDERS * share * (1 - share)) ** 0.5)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, ORDERS)


def _compare_nodes(nodes: DataFrame, agreement: int) -> DataFrame:
    """Candidate links (a, b) within small nodes, given (node, doc, signature)."""

    def links(node: np.ndarray, doc: np.ndarray, signature: np.ndarray) -> pa.RecordBatch:
        found, at, gap = [np.empty((2, 0), np.int64)], np.arange(len(node)), 1
        while len(at := at[at + gap < len(node)]):
            at = at[node[at] == node[at + gap]]
            for part in np.array_split(at, len(at) // 65536 + 1):
                near = part[(signature[part] == signature[part + gap]).sum(axis=1) >= agreement]
                found.append(np.stack([doc[near], doc[near + gap]]))
            if sum(x.shape[1] for x in found) > 1_000_000:
                found = [np.stack(star_links(*np.concatenate(found, axis=1)))]
            gap += 1
        a, b = star_links(*np.concatenate(found, axis=1))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for x in batches:
            new = [x.column(0).to_numpy(), x.column(1).to_numpy(), _signatures(x.column(2))]
            held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
            whole = np.searchsorted(held[0], held[0][-1]) if len(held[0]) else 0  # the last node may go on
            if whole:
                yield links(*(c[:whole] for c in held))
                held = [c[whole:] for c in held]
        if held is not None:
            yield links(*held)

    return nodes.repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def _compare_leaders(members: DataFrame) -> DataFrame:
    """(node, doc, signature, leader, agreement) given all but the last, and leader_signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            equal = (_signatures(x.column("signature")) == _signatures(x.column("leader_signature"))).sum(axis=1)
            columns = [x.column(c) for c in ("node", "doc", "signature", "leader")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(equal)], ["node", "doc", "signature", "leader", "agreement"])

    return members.mapInArrow(run, "node long, doc long, signature binary, leader long, agreement long")


def _compare_few(compared: DataFrame, crowds: DataFrame, around: int, agreement: int) -> DataFrame:
    """Candidate links (a, b) in crowded nodes, given (node, size, few), where
    few documents agree with the leader in less than ``around`` bytes.

    The others are linked with the leader already. They are dealt to parts of
    ``CROWD`` documents, and the few join every part.
    """
    parts = F.ceil(F.col("size") / CROWD)
    part = F.when(F.col("agreement") < around, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc"), parts)))
    dealt = compared.join(crowds, "node").select("node", F.explode(part).alias("part"), "doc", "signature")
    return _compare_nodes(dealt.select(F.xxhash64("node", "part").alias("node"), "doc", "signature"), agreement)


def candidate_links(sets: DataFrame, percent: int = 85) -> DataFrame:
    """Links (a, b) that connect all sets whose similarity may reach ``percent``,
    given (doc, tokens, signature). Sets that are less similar may be linked too."""
    agreement, branches = _least_agreement(percent), branches_needed(percent)
    # Sets this close to the leader leave. What is similar to them is farther from the leader by their distance at most,
    # which at a low limit could be anything, so there only equal signatures leave.
    close = percent if percent > 60 else 100
    around = _least_agreement(percent + close - 100)
    nodes = sets.select(F.posexplode("tokens").alias("order", "token"), "doc", "signature").select(
        F.xxhash64("order", "token").alias("node"), "doc", "signature"
    )
    found = None
    for depth in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count("doc").alias("size"))
        crowds = checked_broadcast(sizes.where(F.col("size") > CROWD))
        if crowds.isEmpty():
            links = _compare_nodes(nodes, agreement)
            return links if found is None else found.union(links)
        small = _compare_nodes(nodes.join(crowds, "node", "left_anti"), agreement)
        members = nodes.join(crowds.select("node"), "node").checkpoint()
        first = F.min_by(F.struct("doc", "signature"), F.xxhash64("node", "doc")).alias("first")
        leaders = members.groupBy("node").agg(F.count("doc").alias("size"), first)
        leaders = leaders.select("node", "size", F.col("first.doc").alias("leader"), F.col("first.signature").alias("leader_signature"))
        compared = _compare_leaders(join_lookup(members, leaders.checkpoint(), "node", "size")).checkpoint()
        found = small if found is None else found.union(small)
        link = F.col("doc").alias("a"), F.col("leader").alias("b")
        if branches > 2:
            unlike = compared.groupBy("node").agg(F.count("doc").alias("size"), F.count_if(F.col("agreement") < around).alias("few"))
            settled = checked_broadcast(unlike.where(F.col("few") <= CROWD))
            found = found.union(compared.join(settled, "node").where(F.col("agreement") >= around).select(*link))
            found = found.union(_compare_few(compared, settled.where("few > 0"), around, agreement))
            compared = compared.join(settled, "node", "left_anti")
        found = found.union(compared.where((F.col("agreement") >= around) | F.lit(depth == DEPTH)).select(*link))
        if depth == DEPTH:
            break
        # The node itself selects the orders, so that all its members branch alike.
        order = lambda branch: F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(ORDERS)).cast("int") + 1
        child = lambda branch: F.xxhash64("node", F.lit(branch), F.substring("signature", order(branch), F.lit(1)))
        nodes = (
            compared.where(F.col("agreement") < ORDERS * close // 100)
            .select(F.explode(F.array(*map(child, range(branches)))).alias("node"), "doc", "signature")
            .checkpoint()
        )
    return found


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (i, j) between sets of which the intersection has at least
    ``percent`` of the union; enough to connect all that such links connect."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    order = np.argsort(code, kind="stable")  # the sets that hold each shingle, one shingle after the other
    holders, starts = owner[order], np.searchsorted(code[order], np.arange(code.max(initial=-1) + 2))
    free, held = np.ones(len(sets), bool), len(sets)
    links, waiting = [], []
    while free.any():
        if not waiting:
            waiting.append(int(np.argmax(free)))
            free[waiting[0]] = False
        if 2 * free.sum() < held:  # forget the sets that are linked already
            keep = free[holders]
            starts = np.concatenate([[0], np.cumsum(keep)])[starts]
            holders, held = holders[keep], free.sum()
        i = waiting.pop()
        mine = code[ends[i] - sizes[i] : ends[i]]
        first, n = starts[mine], starts[mine + 1] - starts[mine]
        places = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(holders[places], minlength=len(sets))
        near = np.flatnonzero(free & (100 * shared >= percent * (sizes[i] + sizes - shared)))
        free[near] = False
        links += ((i, j) for j in near.tolist())
        waiting += near.tolist()
    return links


def _confirm(members: DataFrame, texts: DataFrame, percent: int, shingle: int, word: re.Pattern[bytes]) -> DataFrame:
    """Links (a, b) among the documents of equal ``place``, given (place, doc) and their (doc, text)."""

    def links(docs: list[int], held: list[str]) -> pa.RecordBatch:
        found = similar_sets([shingle_set(t, shingle, word) for t in held], percent) if len(docs) > 1 else []
        ends = [pa.array([docs[x[side]] for x in found], pa.int64()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, docs, held = None, [], []
        for x in batches:
            for place, doc, text in zip(x.column(0).to_pylist(), x.column(1).to_pylist(), x.column(2)):
                if place != last:
                    if len(docs) > 1:
                        yield links(docs, held)
                    last, docs, held = place, [], []
                docs.append(doc)
                held.append(text.as_py())
        yield links(docs, held)

    rows = members.join(texts, "doc").select("place", "doc", "text")
    return rows.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a long, b long").checkpoint()


def confirmed_links(
    groups: DataFrame, texts: DataFrame, percent: int = 85, shingle: int = 5, word: re.Pattern[bytes] = _WORD
) -> DataFrame:
    """Links (a, b) that the full sets confirm within each candidate group.

    ``groups`` has (doc, group, n_shingles), where a group is named after its
    smallest document. One that is too large for a task is cut into blocks,
    and that document joins each of them. What is then still not linked with
    it is compared with every block, so no link is missed.
    """
    blocks = F.ceil(F.sum("n_shingles") / TOGETHER)
    sizes = groups.groupBy("group").agg(blocks.alias("blocks"))
    large = checked_broadcast(sizes.where("blocks > 1"))
    own = lambda n: F.pmod(F.xxhash64("doc"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    placed = groups.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = F.explode(F.when(F.col("doc") == F.col("group"), every("blocks")).otherwise(F.array(own("blocks"))))
    first = _confirm(placed.withColumn("block", block).select(F.xxhash64("group", "block").alias("place"), "doc"), texts, percent, shingle, word)
    if large.isEmpty():
        return first
    linked = connected_components(first, "a", "b").select(F.col("node").alias("doc"), F.col("component").alias("group"))
    members = placed.where("blocks > 1").checkpoint()
    apart = members.join(linked, ["doc", "group"], "left_anti").where(F.col("doc") != F.col("group"))
    if apart.isEmpty():
        return first
    parts = apart.groupBy("group").agg(blocks.alias("parts")).checkpoint()
    left = apart.join(parts, "group").select("group", "doc", own("parts").alias("part"), F.explode(every("blocks")).alias("block"))
    right = members.join(parts, "group").select("group", "doc", F.explode(every("parts")).alias("part"), own("blocks").alias("block"))
    pairs = left.union(right).select(F.xxhash64("group", "part", "block").alias("place"), "doc").distinct()
    return first.union(_confirm(pairs, texts, percent, shingle, word))


def similar_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    percent: int = 85,
    shingle: int = 5,
    word: re.Pattern[bytes] = _WORD,
) -> DataFrame:
    """(``id_col``, n_shingles, component_id) of every row of ``docs``.

    Two documents are linked if their sets of different ``shingle``-word
    shingles share at least ``percent`` of all shingles found in either.
    ``component_id`` is the smallest id reachable over links, the row's own
    included. Texts that are NULL or without words have 0 shingles and are
    linked with nothing, not even each other. Rows with a NULL id take part;
    a group without any id has a NULL component. Repeated ids give repeated
    rows. An empty table gives an empty result; other columns are not read.
    ``word`` matches a word in the UTF-8 text. A lower ``percent`` takes longer.
    """
    work_root(docs.sparkSession)
    # Rows are numbered in a stored copy, since a second read could number them differently.
    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("found", described(F.col("text"), shingle, trees_needed(percent), word)).select("doc", "id", "text", "found.*")
    stored = docs.sparkSession.read.schema(rows.schema).parquet(write_fresh(rows, "shingle_sets"))
    classes = (
        stored.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.count("doc").alias("size"),
            F.min("id").alias("first"),
            F.min("doc").alias("doc"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("tokens").alias("tokens"),
            F.first("signature").alias("signature"),
        )
        .checkpoint()
    )
    groups = connected_components(candidate_links(classes, percent), "a", "b")
    groups = groups.select(F.col("node").alias("doc"), F.col("component").alias("group")).join(classes.select("doc", "n_shingles"), "doc")
    links = confirmed_links(groups.checkpoint(), stored.select("doc", "text"), percent, shingle, word)
    roots = connected_components(links, "a", "b").select(F.col("node").alias("doc"), "component")
    named = classes.select("digest", "size", "first", "doc").join(roots, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    named = named.checkpoint()
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = named.join(least, "component").select("digest", "size", "component_id").checkpoint()
    known = join_lookup(stored.where("n_shingles > 0").select("digest", "id", "n_shingles"), lookup, "digest", "size")
    empty = stored.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return known.select("id", "n_shingles", "component_id").union(empty).withColumnRenamed("id", id_col)


def group_report(docs: DataFrame) -> DataFrame:
    """(group_id, n_docs, sources) of every group of two or more near-duplicate documents.

    ``docs`` has (doc_id, source, text). Documents are linked if they share
    half of their three-word sequences, whatever their case: feeds that copy
    each other often rewrite a part. ``group_id`` is the smallest id of the
    group, ``sources`` its different sources in order; a NULL source counts as
    none. Rows without an id are left out, and texts without words are in no group.
    """
    # The source travels with the id, so that no join is needed to find it again.
    keyed = docs.where("doc_id IS NOT NULL").select(F.struct("doc_id", "source").alias("key"), F.lower("text").alias("text"))
    found = similar_documents(keyed, "key", percent=50, shingle=3, word=re.compile(rb"[^ \t\n\r]+"))
    # Counted by source first, so a large group is a few rows.
    counts = found.groupBy(F.col("component_id.doc_id").alias("group_id"), "key.source").agg(F.count("key").alias("n"))
    groups = counts.groupBy("group_id").agg(
        F.sum("n").alias("n_docs"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    return groups.where("n_docs > 1").orderBy(F.desc("n_docs"), "group_id")
