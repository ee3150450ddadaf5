"""Near-duplicate texts by a chosen-path set similarity join.

A text is the set of its 5-word shingles. Each of several independent trees
sends a set down a path on which the tree's node picks one of the set's minwise
tokens: sets of Jaccard similarity s stay together with probability s at each
step. A node is branched until it is small, or a few times at most, since each
step parts some sets that are alike; then all its sets are compared with one
another, block by block where they are many. What looks alike there by minwise tokens forms loose groups, and
within each loose group every pair is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.components import connected_components, local_labels
from tabfit.llm.scratch import checkpointed
from tabfit.llm.words import SPACED, mix, text_words

SHINGLE_WORDS = 5
#: Link sets when 100 * intersection >= 75 * union.
SIMILARITY_PERCENT = 75
#: Minwise tokens of a set. Their share in common estimates the similarity with a standard error of at most 0.044.
TOKENS = 128
#: Sets go to the same loose group from this share on: four standard errors below the threshold.
LOOSE_SHARE = 0.60
TREES, DEPTH = 14, 4
#: Sets in a node that are compared with one another; larger nodes branch.
NODE_SETS = 400
#: Sets of a block of a node that stays larger; each two blocks are compared in a task of their own.
BLOCK_SETS = 1024
#: Bytes of text of a loose group that one task compares; larger groups are compared block by block.
GROUP_BYTES = 4 << 20

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = [np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD1B54A32D192ED03, 0xABC98388FB8FAC03)]


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text's word hashes, sorted; a shorter text is one shingle, an empty one has none."""
    n = len(words)
    if not n:
        return words
    k = min(n, SHINGLE_WORDS)
    total = np.full(n - k + 1, k, np.uint64)
    for j in range(k):
        total += mix(words[j:n - k + 1 + j] + np.uint64(j)) * _WORD_FACTORS[j]
    return np.unique(mix(total))


def _minwise(shingles: np.ndarray) -> np.ndarray:
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i:i + 1024, None] * _FACTORS).min(axis=0), out=least)
    return least


def _paths(tokens: np.ndarray) -> np.ndarray:
    """The nodes that each set visits: an array of sets x trees x depths."""
    node = np.broadcast_to(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(tokens), TREES)).copy()
    out = np.empty((len(tokens), TREES, DEPTH), np.uint64)
    rows = np.arange(len(tokens))[:, None]
    for depth in range(DEPTH):
        chosen = (node >> np.uint64(40)) % np.uint64(TOKENS)
        node = mix(node * np.uint64(31) + mix(tokens[rows, chosen.astype(np.int64)]))
        out[:, :, depth] = node
    return out


SIGNATURE = "n_shingles long, set_key binary, tokens binary, paths array<long>"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, words, ends in text_words(batch.column("text"), SPACED):
            sets = [shingle_set(words[ends[i]:ends[i + 1]]) for i in range(stop - first)]
            tokens = np.stack([_minwise(s) for s in sets])
            keys = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() if len(s) else None for s in sets]
            paths = _paths(tokens).view(np.int64).reshape(-1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[first:stop], batch.column("text_hash")[first:stop],
                pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                pa.array([t.astype(np.uint8).tobytes() for t in tokens], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (TREES * DEPTH), pa.int32()), pa.array(paths)),
            ], ["doc_id", "text_hash", "n_shingles", "set_key", "tokens", "paths"])


def _by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups, from rows that come sorted by the key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != keys[0]:
            if whole := [*held, *([batch[:cut]] if cut else [])]:
                yield pa.Table.from_batches(whole)
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=1) >= LOOSE_SHARE * TOKENS


def _loose_labels(tokens: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """The groups that look alike among one block's sets, or between two blocks. Sets already joined aren't compared again."""
    label = np.arange(len(tokens))
    across = sides.min() != sides.max()
    left, right = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())

    def meet(i: int, others: np.ndarray) -> None:
        alike = others[_alike(tokens[others], tokens[i])]
        if len(alike):
            joined = np.unique(np.append(label[alike], label[i]))
            label[np.isin(label, joined)] = joined[0]

    meet(right[0], left)
    for i in left.tolist():
        others = right if across else right[i + 1:]
        meet(i, others[label[others] != label[i]])
    return label


def _loose_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of each node, or pair of its blocks; return a star for each group that looks alike."""
    for table in _by_group(batches, "task"):
        task, sides = table.column("task").to_numpy(), table.column("side").to_numpy()
        tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint8).reshape(-1, TOKENS)
        n, found = len(task), [(np.empty(0, np.int64), np.empty(0, np.int64))]
        starts = np.flatnonzero(np.concatenate(([True], task[1:] != task[:-1])))
        sizes = np.diff(np.append(starts, n))
        small = np.repeat(sizes <= NODE_SETS, sizes)
        for step in range(1, min(n, NODE_SETS)):  # small nodes are compared together
            a = np.flatnonzero((task[step:] == task[:-step]) & small[step:])
            if not len(a):
                break
            for i in range(0, len(a), 4096):
                x = a[i:i + 4096]
                x = x[_alike(tokens[x], tokens[x + step])]
                found.append((x, x + step))
        for i in np.flatnonzero(sizes > NODE_SETS):
            rows = slice(starts[i], starts[i] + sizes[i])
            found.append((np.arange(rows.start, rows.stop), _loose_labels(tokens[rows], sides[rows]) + rows.start))
        label = local_labels(n, *map(np.concatenate, zip(*found)))
        rec = table.column("rec").to_numpy()
        hung = np.flatnonzero(label != np.arange(n))
        yield pa.RecordBatch.from_arrays([pa.array(rec[hung]), pa.array(rec[label[hung]])], ["a", "b"])


def _links(sets: list[np.ndarray], sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact links between the sets; where there are two sides, only those between them."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    postings, begin = owner[order], np.concatenate(([0], np.cumsum(np.bincount(token))))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    across, a, b = sides.min() != sides.max(), [], []
    for i in range(len(sets)):
        if across and sides[i]:
            continue
        own = token[ends[i]:ends[i + 1]]
        count = begin[own + 1] - begin[own]
        many = np.concatenate(([0], np.cumsum(count)))
        common = np.bincount(postings[np.arange(many[-1]) + np.repeat(begin[own] - many[:-1], count)], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= SIMILARITY_PERCENT * (sizes + sizes[i] - common))
        linked = linked[sides[linked] == 1] if across else linked[linked > i]
        a.append(np.full(len(linked), i))
        b.append(linked)
    return np.concatenate(a), np.concatenate(b)


def _exact_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide every pair of each loose group, or pair of its blocks, on the full sets; return a star for each linked group."""
    for table in _by_group(batches, "task"):
        tasks = table.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1).tolist(), len(tasks)]
        for at, end in zip(cuts, cuts[1:]):
            part = table[at:end]
            sets = [shingle_set(words[ends[i]:ends[i + 1]])
                    for first, stop, words, ends in text_words(part.column("text").combine_chunks(), SPACED)
                    for i in range(stop - first)]
            a, b = _links(sets, part.column("side").to_numpy())
            label = local_labels(len(sets), a, b)
            hung, rec = np.flatnonzero(label != np.arange(len(sets))), part.column("rec").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(rec[hung]), pa.array(rec[label[hung]])], ["a", "b"])


def _small_nodes(sets: DataFrame) -> DataFrame:
    """The nodes in which each set meets others: rows (node, rec, n), n the node's sets. A node of more than NODE_SETS branches while it can."""
    at = sets.select("rec", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths").select(
        "rec", F.slice("paths", F.col("tree") * DEPTH + 1, DEPTH).alias("path"))
    out = None
    for depth in range(DEPTH):
        here = at.select("rec", "path", F.col("path")[depth].alias("node"))
        counts = here.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        here = checkpointed(here.join(counts, "node"))
        last = depth == DEPTH - 1
        met = (here if last else here.filter(F.col("n") <= NODE_SETS)).select("node", "rec", "n")
        out = met if out is None else out.union(met)
        at = here.filter(F.col("n") > NODE_SETS).select("rec", "path")
        if last or at.isEmpty():
            return out


def _paired(rows: DataFrame, group: str, *columns: str) -> DataFrame:
    """Rows (task, side, *columns): a group whole, or each pair of its blocks where the column ``parts`` says that it has several."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("rec"), F.col("parts")).cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    return rows.select(group, *columns, "part", F.explode(pairs).alias("p")).select(
        F.xxhash64(group, "p.low", "p.high").alias("task"), (F.col("part") != F.col("p.low")).cast("int").alias("side"), *columns)


def _blocks(groups: DataFrame) -> DataFrame:
    """Rows (task, side, rec, text): a loose group whole, or each pair of its blocks where it is large."""
    size = groups.groupBy("loose").agg(F.ceil(F.sum(F.octet_length("text") + 64) / GROUP_BYTES).cast("int").alias("parts"))
    return _paired(groups.join(size, "loose"), "loose", "rec", "text")


def _linked(docs: DataFrame) -> DataFrame:
    """For each row of (doc_id, text, text_hash): doc_id, n_shingles, set_key, and ``least``, the component's first document."""
    hashed = docs.select("doc_id", "text", "text_hash")
    signed = checkpointed(hashed.mapInArrow(_sign, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, {SIGNATURE}"))
    one = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("one")
    sets = (signed.filter("set_key is not null").groupBy("set_key")
            .agg(one, F.first("tokens").alias("tokens"), F.first("paths").alias("paths"))
            .select("set_key", "one", "tokens", "paths", F.monotonically_increasing_id().alias("rec")))
    sets = checkpointed(sets)

    nodes = _small_nodes(sets).withColumn("parts", F.ceil(F.col("n") / BLOCK_SETS).cast("int"))
    met = _paired(nodes, "node", "rec").join(sets.select("rec", "tokens"), "rec")
    met = met.repartition("task").sortWithinPartitions("task", "rec")
    loose = connected_components(met.mapInArrow(_loose_edges, "a long, b long"))
    groups = (loose.select(F.col("id").alias("rec"), F.col("component").alias("loose"))
              .join(sets.select("rec", "one.doc_id", "one.text_hash"), "rec"))
    same = hashed["doc_id"].eqNullSafe(groups["doc_id"]) & (hashed["text_hash"] == groups["text_hash"])
    texts = groups.join(hashed, same).groupBy("loose", "rec").agg(F.min("text").alias("text"))
    tasks = _blocks(texts).repartition("task").sortWithinPartitions("task", "rec")
    linked = connected_components(tasks.mapInArrow(_exact_edges, "a long, b long"))

    named = sets.select("set_key", "rec", "one").join(linked.withColumnRenamed("id", "rec"), "rec", "left")
    named = named.withColumn("component", F.coalesce("component", "rec"))
    least = named.groupBy("component").agg(F.min("one").alias("least"))
    named = named.join(least, "component").select("set_key", "least")
    return signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")


def _with_hash(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"text": F.col("text").cast("string"), "text_hash": F.xxhash64(F.col("text").cast("string"))})


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Each document's number of distinct shingles and the smallest doc_id that it reaches over links.

    Takes columns doc_id and text and returns one row for each row given:
    doc_id, n_shingles, component_id, kept (doc_id = component_id). Words are the
    runs between white space, A-Z lower-cased. Texts that are null or have no
    word have no shingle and stand alone. Rows with the same doc_id count as
    different documents. A null doc_id is linked as any other, but names a
    component only if none of its documents has an id.

    Equal sets are collapsed first, so that copies cost one row from then on.
    The number of text comparisons grows with the square of the distinct texts
    of one loose group, in tasks of at most two blocks of ``GROUP_BYTES``. So
    does that of minwise tokens with a node that branching leaves large, in
    tasks of two blocks of about ``BLOCK_SETS``.
    """
    own = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("least.doc_id"))
    return (_linked(_with_hash(docs.select("doc_id", "text"))).select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component: that with the smallest doc_id, of equal ids the one whose text hashes lowest.

    Of rows that agree in both, one stays. Documents without a word all stay.
    """
    # The caller's columns travel in a struct, so that none clashes with those added here; the text goes along once.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    hashed = docs.select(others, "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    first = _linked(_with_hash(docs.select("doc_id", "text"))).filter("set_key is not null").select(
        F.col("least.doc_id").alias("first_id"), F.col("least.text_hash").alias("first_hash")).distinct()
    same = hashed["doc_id"].eqNullSafe(first["first_id"]) & (hashed["text_hash"] == first["first_hash"])
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = hashed.filter(has_words).join(first, same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    kept = kept.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])
    return kept.union(docs.filter(~has_words))
