"""Near duplicates: a Jaccard join of word shingles by parity sketches.

A set of n shingles is dealt, by hash, into k blocks, and each block's shingles
are XORed.  Every shingle in which two sets differ changes at most one block.
With more blocks than the two sets may differ in, a linked pair therefore
agrees in at least one block: an equality join finds every link.  k depends on
the size band, and sets near a band's edge are entered in two.  Parity bits of
the same kind bound the difference of two sets from below, which drops most
candidates before the sets themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import size_checked, store
from cinelake.llm.words import NOT_SPACE, find_words, mix, text_runs, windows, words_per_text
from cinelake.session import ship_package

#: Fewest bits of a sketch.  Larger sets get more, as a full sketch tells nothing.
SKETCH_BITS = 2048

#: More than the sets of any block.
ALL = 1 << 62


def most_apart(a, b, percent: int):
    """In how many shingles sets of sizes a and b may differ: 100 * both >= percent * either."""
    return (100 - percent) * (a + b) // (100 + percent)


def _blocks(n: int, percent: int) -> int:
    """Blocks for pairs whose smaller set has n shingles: a power of two above what they may differ in."""
    return 1 << int(most_apart(n, n * 100 // percent, percent)).bit_length()


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's blocks, for its size band and, near the edge, the one below.

    Sets that differ in at most d shingles agree in one of the first d + 1 filled
    blocks of either, so later ones are left out.  So are empty blocks, which
    agree in unrelated sets, unless too few are filled.
    """
    n, keys = len(shingles), []
    for k in sorted({_blocks(n, percent), _blocks(-(-n * percent // 100), percent)}):
        block = (shingles >> np.uint64(20)).astype(np.int64) & (k - 1)
        order = np.argsort(block, kind="stable")
        filled, first = np.unique(block[order], return_index=True)
        value = np.zeros(k, np.uint64)
        value[filled] = np.bitwise_xor.reduceat(mix(shingles)[order], first)
        apart = min(k - 1, most_apart(n, n * 100 // percent, percent))
        at = filled[:apart + 1] if len(filled) > apart else np.arange(k)
        keys.append(mix(value[at] + mix(at.astype(np.uint64) + np.uint64(k))))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray, percent: int) -> bytes:
    """Parity bits, a power of two and at least four for each shingle in which linked sets of this size may differ."""
    size = max(SKETCH_BITS, 4 * _blocks(len(shingles), percent))
    bits = np.bincount((shingles >> np.uint64(40)).astype(np.int64) & (size - 1), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def fold_sketches(sketches: list[bytes]) -> dict[int, np.ndarray]:
    """All sketches at each width (in bytes) that occurs: halves of a wider one are XORed; narrower ones are left 0."""
    widths = np.array([len(x) for x in sketches])
    folded = {}
    for width in np.unique(widths).tolist():
        folded[width] = np.zeros((len(sketches), width // 8), np.uint64)
        for i in np.flatnonzero(widths >= width):
            folded[width][i] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width // 8))
    return folded


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    for data, offsets in text_runs(column):
        starts, _, hashes = find_words(data, offsets, NOT_SPACE)
        shingles, bounds = windows(hashes, words_per_text(starts, offsets), size)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            part = np.sort(shingles[a:b])
            yield part[np.concatenate([[True], part[1:] != part[:-1]])] if len(part) else part


def set_id(shingles: np.ndarray) -> int:
    """64 bits of a digest of the whole set: equal sets share it."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(size: int, percent: int):
    """Size, id, sketch and block keys of each text's set; of equal sets in one batch only the first gets keys."""
    @F.arrow_udf("struct<n:bigint,node:bigint,sketch:binary,keys:array<bigint>>")
    def sign(column: pa.Array) -> pa.Array:
        n, node, sketch, keys, seen = [], [], [], [], {None}
        for x in shingle_sets(column, size):
            n.append(len(x))
            node.append(set_id(x) if len(x) else None)
            sketch.append(parity_sketch(x, percent) if len(x) else None)
            keys.append(None if node[-1] in seen else block_keys(x, percent).view(np.int64))
            seen.add(node[-1])
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(sketch, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n", "node", "sketch", "keys"])

    return sign


def _whole_sets(size: int):
    @F.arrow_udf("struct<node:bigint,shingles:binary>")
    def whole(column: pa.Array) -> pa.Array:
        sets = list(shingle_sets(column, size))
        return pa.StructArray.from_arrays(
            [pa.array([set_id(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "shingles"])

    return whole


def _near_sketches(percent: int, most: int):
    """Pairs within one sorted run of equal keys, of sets in different components, that the sketches allow to be linked.

    A set is paired with its ``most`` nearest ones.  If it has more, the rows also name the key.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("key", pa.int64())])

    def pairs(key: int, rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        node, part, n = rows["node"], rows["part"], rows["n"]
        folded, width = fold_sketches(rows["sketch"]), np.array([len(x) for x in rows["sketch"]])
        for i in range(len(node) - 1):
            other = i + 1 + np.flatnonzero(part[i + 1:] != part[i])
            other = other[most_apart(n[i], n[other], percent) >= np.abs(n[i] - n[other])]
            apart, common = np.zeros(len(other), np.int64), np.minimum(width[other], width[i])
            for w in np.unique(common).tolist():
                at = common == w
                apart[at] = np.bitwise_count(folded[w][other[at]] ^ folded[w][i]).sum(axis=1, dtype=np.int64)
            spare = most_apart(n[i], n[other], percent) - apart
            other, spare = other[spare >= 0], spare[spare >= 0]
            left = len(other) > most
            if left:
                other = other[np.lexsort((node[other], -spare))[:most]]
            if len(other):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(node[i], node[other])), pa.array(np.maximum(node[i], node[other])),
                     pa.array([key if left else None] * len(other), pa.int64())], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                if held and keys[a] != key:
                    yield from pairs(key, _columns(held))
                    held = []
                key = int(keys[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield from pairs(key, _columns(held))

    def _columns(parts: list[pa.RecordBatch]) -> dict:
        table = pa.Table.from_batches(parts)
        return {x: table[x].to_pylist() if x == "sketch" else table[x].to_numpy() for x in ("node", "part", "n", "sketch")}

    return compare


def connect(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): rows (node, label), label the smallest node.

    Large and small stars in turn: every node's larger neighbours, then its
    smaller ones, are tied to the least node among them.  Edges only get fewer,
    and end as one star for each component.
    """
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "label") % (1 << 31))).first()
    stars = store(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct())
    before = None
    while before != (now := state(stars)):
        before = now
        around = Window.partitionBy("node")
        both = stars.unionByName(stars.select(F.col("label").alias("node"), F.col("node").alias("label")))
        large = both.withColumn("least", F.least("node", F.min("label").over(around))).where("label > node").select(
            F.col("label").alias("node"), F.col("least").alias("label")).repartition("node").distinct()  # dealt out once for both steps
        small = large.withColumn("least", F.min("label").over(around))
        tied = small.select("node", F.col("least").alias("label")).unionByName(
            small.where("label > least").select(F.col("label").alias("node"), F.col("least").alias("label")))
        stars = store(tied.distinct())
    return stars.unionByName(stars.select("label").distinct().select(F.col("label").alias("node"), "label"))


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, label) after more links (a, b)."""
    label = lambda node: labels.select(F.col("node").alias(node), F.col("label").alias(f"_{node}"))
    ends = links.join(label("a"), "a", "left").join(label("b"), "b", "left").select(
        F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")).where("a != b")
    merged = store(connect(ends)).withColumnRenamed("label", "_now")
    known = labels.join(merged.withColumnRenamed("node", "label"), "label", "left").select("node", F.coalesce("_now", "label").alias("label"))
    single = merged.join(labels, "node", "left_anti").select("node", F.col("_now").alias("label"))
    return known.unionByName(single)


def _linked(docs: DataFrame, signed: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the candidate pairs (a, b) whose whole sets are similar enough."""
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    ids = store(signed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("id")).select("id").distinct())
    sets = docs.join(size_checked(ids), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    sets = sets.select(_whole_sets(size)("text").alias("s")).select("s.*").dropDuplicates(["node"])
    sets = store(sets)

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(one, other, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    return pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b").where(
        similar("one", "other")).select("a", "b")


def find_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Component of near duplicates of each document (doc_id, text).

    Returns doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id that
    links lead to.  Texts link when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` % or more.  A text with fewer words is one
    shingle; one without words, or null, links with nothing.  Documents without
    a doc_id take part in links but never name a component.
    """
    return _components(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def _components(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """As ``find_duplicates``, with each row's set id (``node``) and its component's least one (``label``)."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    signed = store(docs.select("doc_id", _signatures(size, percent)("text").alias("s")).select("doc_id", "s.*"))
    same = Window.partitionBy("key")
    shared = signed.select("node", F.explode("keys").alias("key")).withColumns(
        {"low": F.min("node").over(same), "high": F.max("node").over(same)})
    shared = store(shared.where("low < high").select("key", "node", "low").distinct())
    facts = store(signed.where("n > 0").join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch")))

    # First every set against the least one that shares a block: most links lie here.
    schema = "a long, b long, key long"
    star = shared.where("low < node").select("low", "node").distinct().withColumn("key", F.xxhash64("low", "node"))
    near = star.select("key", F.explode(F.array("low", "node")).alias("node")).join(facts, "node").withColumn("part", F.col("node"))
    near = near.select("key", "node", "part", "n", "sketch").repartition("key").sortWithinPartitions("key")
    tested = store(near.mapInArrow(_near_sketches(percent, 1), schema).select("a", "b"))
    links = store(_linked(docs, signed, tested, size, percent))
    # Sets tied to the same one are in one component; that is enough to skip most pairs below.
    labels = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("label")).groupBy("node").agg(F.min("label").alias("label"))

    # Then, where components share a block, every set against its nearest one in another: that links most components.
    # What pairs are left between components all come last, from the blocks that hold more than those.
    def across(blocks: DataFrame, labels: DataFrame, most: int) -> DataFrame:
        parts = blocks.join(labels, "node", "left").select("key", "node", F.coalesce("label", "node").alias("part"))
        parts = parts.withColumns({"least": F.min("part").over(same), "most": F.max("part").over(same)}).where("least < most")
        sets = parts.select("key", "node", "part").join(facts, "node").select("key", "node", "part", "n", "sketch")
        return store(sets.repartition("key").sortWithinPartitions("key").mapInArrow(_near_sketches(percent, most), schema))

    nearest = across(shared.select("key", "node"), labels, 1)
    new = store(nearest.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"))
    labels = store(connect(links.unionByName(_linked(docs, signed, new, size, percent))))

    left = nearest.where("key is not null").select("key").distinct()
    rest = across(shared.select("key", "node").join(left, "key", "left_semi"), labels, ALL)
    rest = store(rest.select("a", "b").distinct().join(tested.unionByName(new), ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        labels = _merge(labels, _linked(docs, signed, rest, size, percent))

    rows = signed.select("doc_id", "n", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = rows.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "node", "label")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component the document with the smallest doc_id stays.

    Different texts may share a doc_id: each is judged by its own component.
    Rows that repeat both doc_id and text count once.  Rows without a doc_id stay.
    """
    found = store(_components(docs, size, percent))
    extra = store(found.where("component_id != doc_id").select("doc_id").distinct())
    shared = store(found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if shared.isEmpty():
        return docs.join(size_checked(extra), "doc_id", "left_anti").select(docs.columns)
    shared = size_checked(shared)
    kept = docs.join(shared, "doc_id", "left_anti").join(size_checked(extra), "doc_id", "left_anti").select(docs.columns)
    several = docs.join(shared, "doc_id", "left_semi").withColumn("_set", _whole_sets(size)("text")).withColumn(
        "_node", F.when(F.octet_length("_set.shingles") > 0, F.col("_set.node"))).drop("_set")
    first = found.where("doc_id is not null and node is not null").groupBy("label").agg(
        F.min(F.struct("doc_id", F.col("node").alias("_node"))).alias("s")).select("s.*")
    worded = several.join(first, ["doc_id", "_node"], "left_semi").dropDuplicates(["doc_id", "_node"])
    wordless = several.where("_node is null").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(worded.select(docs.columns)).unionByName(wordless.select(docs.columns))


def document_duplicates(spark: SparkSession, lake: str) -> DataFrame:
    """The near-duplicate component of every document, by runs of 4 words and 85 %."""
    return find_duplicates(spark.read.parquet(f"{lake}/documents.parquet"), size=4, percent=85)
