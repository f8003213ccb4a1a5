"""Groups of documents that share most of their word n-grams, found exactly.

The documents are rows, the n-grams columns of a sparse 0-1 matrix, and its
product with its own transpose holds how many n-grams each pair shares. The
sizes of two sets bound how many n-grams can be in only one of them if the pair
is linked, D at most. Bounds of this kind leave few cells of the product to work
out, and lose none that matters:

- Documents of equal sets are one row.
- The columns are dealt into D + 1 bands by hash, so a linked pair agrees on a
  whole band. Only rows that do are compared further. A passage that many
  documents share fills few bands.
- Each row has a bit sketch in which every n-gram flips one bit. The sketches of
  a linked pair differ in D bits at most.

Rows that pass are tied into families. Within each, blocks of rows are
multiplied, a block of columns at a time, and the counts decide.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import Forest, components
from tarmac.llm.text import Texts, each_piece, mix, word_hashes
from tarmac.session import stored

#: Band entries that are sorted together in a task, and that a block holds on average.
FLUSH, BLOCK = 1 << 18, 1 << 20
#: 64-bit words of the shortest sketches.
SKETCH = 16
#: Sets that a task sends on for one band.
CROWD = 8
#: Rows of one meeting, and of one family, that are compared in one group.
MEETING_ROWS, FAMILY_ROWS = 2048, 512
#: A class holds sets of up to so many times its smallest size.
RATIO = 1.7


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed n-grams in order, one text after another, and their offsets.

    A text of fewer than n words has one n-gram, all of its words; one without
    words has none.
    """
    words, first = word_hashes(texts)
    weight = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    gram = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        gram += words[k : len(words) - n + 1 + k] * weight[k]
    gram = mix(gram)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            sets.append(np.unique(gram[a : b - n + 1]))
        elif b > a:
            sets.append(mix(np.array([(words[a:b] * weight[: b - a]).sum() + np.uint64(b - a)])))
        else:
            sets.append(words[:0])
    return np.concatenate([*sets, words[:0]]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def set_names(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same wherever the set occurs."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def sketch(grams: np.ndarray) -> bytes:
    """Bits of a set, flipped once by each n-gram: two for each n-gram at least, a power of two in number."""
    bits = 64 * SKETCH << max(0, (2 * len(grams) // (64 * SKETCH)).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """A sketch as one of fewer words, which is what a shorter one of the same set would be."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def only_once(percent: int, sizes: np.ndarray | int) -> np.ndarray | int:
    """Most n-grams that are in only one of two linked sets, whose sizes add up to this."""
    return (100 - percent) * sizes // (100 + percent)


class Bands:
    """Bands of columns for sets that must agree on `percent` of their union."""

    def __init__(self, percent: int):
        self.percent = percent
        self.floors = [1]  # smallest size of each class

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Signatures of a set's bands, in its own class and in each larger one that holds sets it can be linked to."""
        size = len(grams)
        while self.floors[-1] <= size * 100 // self.percent + 1:
            self.floors.append(max(self.floors[-1] + 1, int(self.floors[-1] * RATIO)))
        own = bisect.bisect_right(self.floors, size) - 1
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))])
        found = []
        for kind in range(own, len(self.floors)):
            if kind > own and 100 * size < self.percent * self.floors[kind]:
                break
            while len(self.floors) < kind + 2:
                self.floors.append(max(self.floors[-1] + 1, int(self.floors[-1] * RATIO)))
            count = only_once(self.percent, 2 * (self.floors[kind + 1] - 1)) + 1
            edges = np.arange(1, count, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // count)
            cut = np.concatenate([[0], np.searchsorted(grams, edges), [size]])
            value = total[cut[1:]] - total[cut[:-1]]
            tag = mix(np.arange(count, dtype=np.uint64) + np.uint64(kind << 40))
            full = cut[1:] > cut[:-1]
            found.append(mix(value[full] + tag[full]))
            # Two rows can agree only on bands that are empty in both. Then, for one of these, the next band
            # differs by a single n-gram: it is matched with each of its n-grams left out in turn.
            for band in np.flatnonzero(~full):
                after = (band + 1) % count
                inside = mix(grams[cut[after] : cut[after + 1]] ^ np.uint64(0x5851F42D4C957F2D))
                found.append(mix(np.append(value[after] - inside, value[after]) + tag[band : band + 1] * np.uint64(3)))
        return np.concatenate(found)


def _runs(keys: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (key, id) pairs in order with what else belongs to them; each key's first place and number of ids."""
    order = np.lexsort((others[0], keys))
    keys, *others = (x[order] for x in (keys, *others))
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (others[0][1:] != others[0][:-1])
    keys, *others = (x[new] for x in (keys, *others))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys, *others, first, np.diff(np.append(first, len(keys)))


def _meetings(docs: DataFrame, text: str, n: int, percent: int, blocks: int) -> DataFrame:
    """(meeting, set) for the sets that agree on a band with another one.

    A meeting bears the name of those who meet, so that two sets that agree on
    hundreds of bands meet once. A task sends on at most CROWD of its own sets
    for a band. Of more it sends one, marked, and names the others itself; the
    meeting then bears the band's name. So a band that very many sets agree on
    reaches a block a few times for each task.
    """
    shift = np.uint64(64 - blocks.bit_length() + 1)
    plain, marked, named = 0, 1, 2

    def split(batches):
        bands, keys, ids, held = Bands(percent), [], [], 0

        def packed():
            key, name, first, size = _runs(np.concatenate(keys), np.concatenate(ids))
            crowded = np.repeat(size > CROWD, size)
            leads = np.zeros(len(key), bool)
            leads[first] = True
            rows = []
            for kind, chosen in ((plain, ~crowded), (marked, crowded & leads), (named, crowded)):
                k, a = key[chosen], name[chosen]
                block = (k >> shift).astype(np.int64)
                start = np.flatnonzero(np.diff(block, prepend=-1))
                for i, j in zip(start, np.append(start[1:], len(k)).astype(int)):
                    # What is named already may go anywhere: it is dealt out by its first member.
                    where = block[i] if kind != named else int(a[i]) % blocks
                    rows.append((where, kind, k[i:j].tobytes(), a[i:j].tobytes()))
            kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["block", "kind", "band", "set"])

        for batch in batches:
            for _, _, texts in each_piece(batch.column(text)):
                grams, offsets = shingle_sets(texts, n)
                for name, i, j in zip(set_names(grams, offsets), offsets[:-1], offsets[1:]):
                    if j > i:
                        keys.append(bands.of(grams[i:j]))
                        ids.append(np.full(len(keys[-1]), name))
                        held += len(keys[-1])
                if held > FLUSH:
                    yield packed()
                    keys, ids, held = [], [], 0
        if keys:
            yield packed()

    def gather(table: pa.Table) -> pa.Table:
        def column(kind, name, dtype):
            return np.frombuffer(b"".join(table.filter(pc.equal(table.column("kind"), kind)).column(name).to_pylist()), dtype)

        key, one = column(plain, "band", np.uint64), column(marked, "band", np.uint64)
        mark = np.concatenate([np.zeros(len(key), bool), np.ones(len(one), bool)])
        ids = np.concatenate([column(plain, "set", np.int64), column(marked, "set", np.int64)])
        key, ids, mark, first, size = _runs(np.concatenate([key, one]), ids, mark)
        if len(key):
            who = mix(np.add.reduceat(mix(ids.view(np.uint64)), first))
            partial = np.isin(key[first], one)
            key = np.repeat(np.where(partial, key[first], who), size)
        several = np.repeat(size > 1, size)
        return pa.table({
            "meeting": np.concatenate([key[several].view(np.int64), column(named, "band", np.int64)]),
            "set": np.concatenate([ids[several], column(named, "set", np.int64)]),
        })

    sent = docs.select(text).mapInArrow(split, "block int, kind int, band binary, set binary")
    return sent.groupBy("block").applyInArrow(gather, "meeting long, set long").distinct()


def in_groups(rows: DataFrame, key: str, member: str, limit: int, blocks: int) -> DataFrame:
    """`rows` with a group and a block, so that any two rows of equal key share a group.

    A key with more than `limit` rows is dealt into parts, and each pair of parts
    is a group. A block holds whole groups.
    """
    large = stored(rows.groupBy(key).agg(F.ceil(F.count("*") / limit).cast("int").alias("parts")).where("parts > 1"), "large-keys")
    own = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    dealt = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("group", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
    return dealt.drop("parts", "own", "other").withColumn("block", F.pmod("group", F.lit(blocks)).cast("int"))


def similar_sketches(table: pa.Table, percent: int) -> pa.Table:
    """Edges between rows of equal group whose sketches differ little enough for a link."""
    order = np.argsort(table.column("group").to_numpy(), kind="stable")
    group, name, size = (table.column(c).to_numpy()[order] for c in ("group", "set", "n_shingles"))
    start, end = np.searchsorted(group, group), np.searchsorted(group, group, side="right")
    kept = table.column("sketch").combine_chunks()
    words = pc.binary_length(kept).to_numpy(zero_copy_only=False)[order].astype(np.int64) // 8
    # The rows of a group are compared at the length of its shortest sketch.
    least = np.minimum.reduceat(words, np.unique(start))[np.searchsorted(np.unique(start), start)] if len(words) else words
    forest = Forest()
    for length in np.unique(least):
        own = np.flatnonzero(least == length)
        bits = np.stack([folded(np.frombuffer(kept[int(k)].as_buffer(), np.uint64), length) for k in order[own]])
        last = np.searchsorted(own, end[own])
        rows = np.arange(len(own))
        for step in range(1, len(own)):  # each row with the one `step` places after it
            rows = rows[rows + step < last[rows]]
            if not len(rows):
                break
            for i in range(0, len(rows), max(1, (1 << 17) // length)):
                x = rows[i : i + max(1, (1 << 17) // length)]
                y = x + step
                differ = np.bitwise_count(bits[x] ^ bits[y]).sum(1, dtype=np.int64)
                near = differ <= only_once(percent, size[own[x]] + size[own[y]])
                forest.add(name[own[x[near]]], name[own[y[near]]])
    return pa.table(dict(zip(("a", "b"), forest.edges())))


def multiply_rows(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The linked pairs of a block of rows, from its matrix times its transpose.

    Counts add up over blocks of columns; a column with a single row adds nothing.
    """
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 1024):
        a, b = np.searchsorted(column, [first, first + 1024])
        part = np.zeros((len(sets), 1024), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        total += part @ part.T
    union = size[:, None] + size - total
    a, b = np.nonzero(np.triu(100 * total.astype(np.float64) >= percent * union.astype(np.float64), 1))
    return a, b


def linked_sets(table: pa.Table, percent: int) -> pa.Table:
    """Edges between rows of equal group that are linked."""
    order = np.argsort(table.column("group").to_numpy(), kind="stable")
    group, name = (table.column(c).to_numpy()[order] for c in ("group", "set"))
    grams = table.column("grams").combine_chunks()
    start = np.flatnonzero(np.diff(group, prepend=group[:1] - 1)) if len(group) else []
    forest = Forest()
    for i, j in zip(start, np.append(start[1:], len(group)).astype(int)):
        if j - i > 1:
            a, b = multiply_rows([np.frombuffer(grams[int(k)].as_buffer(), np.uint64) for k in order[i:j]], percent)
            forest.add(name[i:j][a], name[i:j][b])
    return pa.table(dict(zip(("a", "b"), forest.edges())))


def group_documents(docs: DataFrame, n: int = 4, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each document.

    A document's set holds its distinct runs of n words, A-Z lower-cased; words
    are separated by ASCII white space. A document of fewer words has one run,
    all of them. Documents are linked if their sets' intersection is at least
    `percent` of their union. component_id is the smallest key reachable by
    links. Null and empty texts, and those without words, have no n-grams and no
    links. Keys are distinct integers.
    """
    kind = docs.schema[key].dataType.simpleString()

    def name(batches):
        for batch in batches:
            for start, stop, texts in each_piece(batch.column(text)):
                grams, offsets = shingle_sets(texts, n)
                bits = [sketch(grams[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).slice(start, stop - start), pa.array(np.diff(offsets)), pa.array(set_names(grams, offsets)), pa.array(bits, pa.binary())],
                    names=[key, "n_shingles", "set", "sketch"],
                )

    def content(batches):
        for batch in batches:
            for start, stop, texts in each_piece(batch.column(text)):
                grams, offsets = shingle_sets(texts, n)
                whole = [grams[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_names(grams, offsets)), pa.array(whole, pa.binary())], names=["set", "grams"])

    texts = docs.select(key, text)
    named = stored(texts.mapInArrow(name, f"`{key}` {kind}, n_shingles long, set long, sketch binary"), "shingle-sets")
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = 1 << max(8, (total * 3 // 10 // BLOCK).bit_length())
    met = stored(_meetings(docs, text, n, percent, blocks), "meetings")
    first = stored(
        named.where("n_shingles > 0").groupBy("set").agg(F.min(key).alias(key), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch")), "distinct-sets"
    )
    sketched = in_groups(met, "meeting", "set", MEETING_ROWS, blocks).join(first.select("set", "n_shingles", "sketch"), "set")
    edges = sketched.groupBy("block").applyInArrow(lambda t: similar_sketches(t, percent), "a long, b long")
    families = components(edges)
    members = stored(
        families.select(F.col("node").alias("set"), F.col("component").alias("family")).unionByName(
            families.select(F.col("component").alias("set"), F.col("component").alias("family")).distinct()
        ), "families",
    )
    wanted = members.join(first.select("set", key), "set").select(key)
    sets = texts.join(wanted, key, "left_semi").mapInArrow(content, "set long, grams binary").join(members, "set")
    links = in_groups(stored(sets, "family-rows"), "family", "set", FAMILY_ROWS, blocks)
    tied = components(links.groupBy("block").applyInArrow(lambda t: linked_sets(t, percent), "a long, b long"))
    root = named.join(tied, F.col("set") == F.col("node"), "left").select(key, "n_shingles", F.coalesce("component", "set").alias("root"))
    root = stored(root, "roots")
    least = stored(root.where("n_shingles > 0").groupBy("root").agg(F.min(key).alias("component_id")), "components")
    alone = root.where("n_shingles = 0").select(key, "n_shingles", F.col(key).alias("component_id"))
    return root.where("n_shingles > 0").join(least, "root").select(key, "n_shingles", "component_id").unionByName(alone)
