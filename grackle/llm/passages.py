"""Find passages of at least fifty words that recur, also slightly changed, in other documents.

Every run of eight words is a seed.  Seeds are packed into buckets, where
numpy sorts them, and those of a single document go.  Each place is linked to
the first document that shares its next fifty words, or else to the first
ones that share fewer, so a passage in many documents costs one link for
each.  Which document comes first depends on the seed, so two documents that
share several common runs are linked by some of them.  The links between two
documents are chained in order, and the words around a chain are aligned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grackle.llm.components import stored
from grackle.llm.text import MIX, WordHashes, mixed, release_memory, text_or_empty
from grackle.session import small_batches

SEED_WORDS = 8

LEAST_WORDS = 50
SIMILARITY = 0.8

#: Words from a place on that its code stands for, and the bits for each; the first 32 bits are the seed's.
#: Codes are most of what is shuffled, so they take seven bytes.
CONTEXTS = {SEED_WORDS: 32, 2 * SEED_WORDS: 12, LEAST_WORDS: 12}
CODE_BITS = sum(CONTEXTS.values())

#: Orders of the documents, one of which a seed chooses.
ORDERS = 12

#: Words for each bucket of seeds, the fewest buckets, and the words that a task packs at a time.
BUCKET_WORDS = 1 << 20
LEAST_BUCKETS = 64
PACKED_WORDS = 1 << 18

#: A well-spread 64-bit value for each 16-bit word.
SPREAD = mixed(np.arange(1, 65537, dtype=np.uint64))

#: Cost of each word skipped between two links of a chain; a link is worth its words.
GAP_COST = 0.1

#: Costs of a replaced, added or missing word at the ends of a chain: the second one counts
#: where the first one leaves too short a passage.  The balance may fall by the cost of MOST_EDITS.
EDIT_COSTS = 3, 1
MOST_EDITS = 4

#: Words on either side of a chain that the alignment may add.
MARGIN = 128


def document_key(docs: DataFrame) -> F.Column:
    """A hash of doc_id and text, shared by repeated rows."""
    return F.xxhash64(docs["doc_id"], text_or_empty(docs))


def runs(words: np.ndarray, sizes: Iterable[int]) -> Iterator[np.ndarray]:
    """For each size, a hash of the run of so many words at every place; missing words at the end count as 0."""
    values = np.concatenate([SPREAD[words], np.zeros(max(sizes), np.uint64)])
    powers, inverse = np.full((2, len(values)), MIX)
    inverse[:] = pow(int(MIX), -1, 1 << 64)
    powers[0] = inverse[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers))])
    inverse = np.cumprod(inverse)[: len(words)]
    for size in sizes:
        yield mixed((total[size : size + len(words)] - total[: len(words)]) * inverse)


def profiles(docs: DataFrame) -> DataFrame:
    """key, doc_id and words (16 bits for each) of every document."""
    rows = docs.select(document_key(docs).alias("key"), "doc_id", text_or_empty(docs).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        known = WordHashes()
        for batch in batches:
            words = [(known.of(t.as_py().split()) >> np.uint64(48)).astype("<u2").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.binary())], ["key", "doc_id", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"key long, doc_id {kind}, words binary")


def packed(codes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Codes, keys, seeds for each key and places as short bytes; seeds of one document stand together, in order.

    A place is stored as its distance from the document's last one, byte by
    byte, as most upper bytes are 0.
    """
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    steps = np.diff(places, prepend=0)
    steps[first] = places[first]
    return (
        codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : CODE_BITS // 8].tobytes(),
        keys[first].astype("<i8").tobytes(),
        np.diff(first, append=len(keys)).astype("<u4").tobytes(),
        steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(),
    )


def unpacked(codes: bytes, keys: bytes, seeds: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, keys and places from :func:`packed`."""
    short = np.frombuffer(codes, np.uint8).reshape(-1, CODE_BITS // 8)
    whole = np.zeros((len(short), 8), np.uint8)
    whole[:, : CODE_BITS // 8] = short
    sizes = np.frombuffer(seeds, "<u4").astype(np.int64)
    first = np.cumsum(sizes) - sizes
    steps = np.frombuffer(places, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0].astype(np.int64)
    total = np.cumsum(steps)
    found = total - np.repeat(total[first] - steps[first], sizes)
    return whole.view("<u8")[:, 0], np.repeat(np.frombuffer(keys, "<i8"), sizes), found.astype(np.int32)


def pack_seeds(keys: np.ndarray, texts: list[bytes], buckets: int) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
    """Bucket and :func:`packed` seeds of a few documents.

    A code holds the hash of the seed and of the longer runs that begin with it.
    """
    words = np.frombuffer(b"".join(texts), "<u2")
    sizes = np.array([len(t) // 2 for t in texts])
    places = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(places <= np.repeat(sizes, sizes) - SEED_WORDS)
    codes, shift = np.zeros(len(whole), np.uint64), CODE_BITS
    for n, (hashes, bits) in enumerate(zip(runs(words, CONTEXTS), CONTEXTS.values())):
        hashes, shift = hashes[whole], shift - bits
        if n == 0:
            bucket = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
        codes |= hashes >> np.uint64(64 - bits) << np.uint64(shift)
    order = np.argsort(bucket.astype(np.uint16) if buckets <= 65536 else bucket, kind="stable")
    codes, owners, places = codes[order], np.repeat(keys, sizes)[whole][order], places[whole][order]
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))
    for n, (first, end) in enumerate(zip([0, *ends], ends)):
        if first < end:
            yield n, *packed(codes[first:end], owners[first:end], places[first:end])


def link_places(codes: np.ndarray, keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links (key, place, source, source place) between documents that share a seed.

    The source is the least key among the places with the same code.  Places
    that share LEAST_WORDS words with it are done.  The others, and the sources
    themselves, are linked again among all that share a shorter run, each with
    the first key in the seed's own order.
    """
    order = np.argsort(codes)
    seeds = codes[order] >> np.uint64(CODE_BITS - CONTEXTS[SEED_WORDS])
    equal = np.concatenate([[False], seeds[1:] == seeds[:-1], [False]])
    order = order[equal[1:] | equal[:-1]]
    codes, keys, places = codes[order], keys[order], places[order]
    own = mixed(keys.view(np.uint64) + (codes >> np.uint64(CODE_BITS - CONTEXTS[SEED_WORDS])) % np.uint64(ORDERS) * MIX)
    found = []
    for size, bits in reversed(CONTEXTS.items()):
        order = np.lexsort((places, keys if size >= LEAST_WORDS else own, codes))
        codes, keys, places, own = codes[order], keys[order], places[order], own[order]
        first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
        source = np.repeat(first, np.diff(np.append(first, len(codes))))
        linked = keys != keys[source]
        found.append((keys[linked], places[linked], keys[source][linked], places[source][linked]))
        if size >= LEAST_WORDS:
            codes, keys, places, own = codes[~linked], keys[~linked], places[~linked], own[~linked]
        codes = codes >> np.uint64(bits)
    keys, places, sources, others = (np.concatenate(c) for c in zip(*found))
    # The lesser key is always the source, so the least holder of a passage keeps it.
    turned = keys < sources
    return tuple(np.where(turned, b, a) for a, b in ((keys, sources), (places, others), (sources, keys), (others, places)))


def seed_links(known: DataFrame) -> DataFrame:
    """key, place, source and source_place of all linked seeds."""
    total = known.agg(F.sum(F.length("words"))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, total // 2 // BUCKET_WORDS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            part = np.cumsum([len(t) for t in texts]) // (2 * PACKED_WORDS)
            for n in np.unique(part):
                first, end = np.searchsorted(part, [n, n + 1])
                rows = list(pack_seeds(keys[first:end], texts[first:end], buckets))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 4))],
                        ["bucket", "codes", "keys", "seeds", "places"],
                    )

    def link(table: pa.Table) -> pa.Table:
        release_memory()
        parts = zip(*(table.column(c).to_pylist() for c in ("codes", "keys", "seeds", "places")))
        codes, keys, places = map(np.concatenate, zip(*(unpacked(*part) for part in parts)))
        return pa.table(dict(zip(("key", "place", "source", "source_place"), link_places(codes, keys, places))))

    seeds = known.select("key", "words").mapInArrow(pack, "bucket int, codes binary, keys binary, seeds binary, places binary")
    return seeds.groupBy("bucket").applyInArrow(link, "key long, place int, source long, source_place int")


def thinned(places: pa.ListArray, others: pa.ListArray) -> Iterator[list[tuple[int, int]]]:
    """For each row, the links without those that lie inside links next to them on the same diagonal."""
    sizes = np.diff(places.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    places, others = places.flatten().to_numpy(), others.flatten().to_numpy()
    order = np.lexsort((places, others - places, rows))
    places, others, rows = places[order], others[order], rows[order]
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = (np.diff(rows) != 0) | (np.diff(others - places) != 0) | (np.diff(places) > 1)
    first = np.flatnonzero(new)
    kept = (np.arange(len(places)) - np.repeat(first[:-1], np.diff(first))) % SEED_WORDS == 0
    kept |= new[1:]
    links = list(zip(places[kept].tolist(), others[kept].tolist()))
    ends = np.cumsum(np.bincount(rows[kept], minlength=len(sizes))).tolist()
    for start, end in zip([0, *ends], ends):
        yield links[start:end]


def chains(links: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Split links (place, source place) into chains that ascend in both.

    A chain's score is the words of its links less the cost of the words
    skipped between them.  Written as a sum of one part for each link, the
    best link before a place is a maximum over a prefix of the source
    places, which a Fenwick tree keeps.
    """
    links = sorted(set(links))
    order = sorted({source for _, source in links})
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(order) + 1)
    scores, before, waiting = [], [], []
    for n, (place, source) in enumerate(links):
        while waiting and links[waiting[0]][0] < place:
            m = waiting.pop(0)
            entry = scores[m] + GAP_COST * sum(links[m]), m
            at = bisect_left(order, links[m][1]) + 1
            while at <= len(order):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (-np.inf, -1), bisect_left(order, source)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (place + source)
        scores.append(SEED_WORDS + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(n)
    used = [False] * len(links)
    for n in sorted(range(len(links)), key=lambda n: -scores[n]):
        chain = []
        while n >= 0 and not used[n]:
            used[n] = True
            chain.append(links[n])
            n = before[n]
        if chain:
            yield chain[::-1]


def neighbours(found: list[list[tuple[int, int]]]) -> Iterator[tuple]:
    """Chains whose surroundings overlap, together: the words around them in both texts, then their places in each."""
    held: list[list[tuple[int, int]]] = []
    at = 0, 0, 0, 0
    for chain in found:
        (x, y), (p, q) = chain[0], chain[-1]
        own = max(x - MARGIN, 0), p + SEED_WORDS + MARGIN, max(y - MARGIN, 0), q + SEED_WORDS + MARGIN
        both = min(at[0], own[0]), max(at[1], own[1]), min(at[2], own[2]), max(at[3], own[3])
        if held and sum(both[1::2]) - sum(both[::2]) > sum(at[1::2]) - sum(at[::2]) + sum(own[1::2]) - sum(own[::2]):
            yield *at, *([[link[side] for link in c] for c in held] for side in (0, 1))
            held = []
        at = both if held else own
        held.append(chain)
    if held:
        yield *at, *([[link[side] for link in c] for c in held] for side in (0, 1))


def extend(a: list[int], b: list[int], edit_cost: int) -> tuple[int, int, int]:
    """How far an alignment from the start of a and b goes on in each of them, and its equal words.

    An equal word gains 1; a replaced, added or missing word costs ``edit_cost``.
    For each number of edits the furthest place on each diagonal is kept, as
    long as its balance is not too far below the best one so far.
    """
    run = next((n for n, (own, other) in enumerate(zip(a, b)) if own != other), min(len(a), len(b)))
    if set(a[run : run + MOST_EDITS + 1]).isdisjoint(b[run : run + MOST_EDITS + 1]):
        return run, run, run
    best, end = 0, (0, 0, 0)
    size, other_size = len(a), len(b)
    a, b = [*a, -1], [*b, -2]  # marks that equal no word end every run of equal words
    front, cost = {0: (0, 0)}, 0
    while front:
        ahead: dict[int, tuple[int, int]] = {}
        for diagonal, (i, equal) in front.items():
            start, j = i, i - diagonal
            while a[i] == b[j]:
                i += 1
                j += 1
            equal += i - start
            balance = equal - cost
            if balance > best:
                best, end = balance, (i, j, equal)
            if balance - edit_cost >= best - MOST_EDITS * edit_cost:
                if i < size:
                    step = i + 1, equal
                    if j < other_size and (diagonal not in ahead or step > ahead[diagonal]):
                        ahead[diagonal] = step
                    if diagonal + 1 not in ahead or step > ahead[diagonal + 1]:
                        ahead[diagonal + 1] = step
                if j < other_size and (diagonal - 1 not in ahead or (i, equal) > ahead[diagonal - 1]):
                    ahead[diagonal - 1] = i, equal
        front, cost = ahead, cost + edit_cost
    return end


def common(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; bit i of ``open_`` says that word i of a adds none yet."""
    if a == b:
        return len(a)
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = open_ = (1 << len(a)) - 1
    for word in b:
        hit = open_ & places.get(word, 0)
        open_ = (open_ + hit | open_ - hit) & every
    return len(a) - open_.bit_count()


def similar_parts(
    a: list[int], b: list[int], chain: list[tuple[int, int]], least_words: int, similarity: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """First and last word of each long passage in a and in b, and the share of equal words.

    A chain that is not similar enough is cut at its widest gap.
    """
    waiting = [chain]
    while waiting:
        chain = waiting.pop()
        (x, y), (p, q) = chain[0], chain[-1]
        p, q = p + SEED_WORDS, q + SEED_WORDS
        sides = (
            (a[max(x - MARGIN, 0) : x][::-1], b[max(y - MARGIN, 0) : y][::-1]),
            (a[p : p + MARGIN], b[q : q + MARGIN]),
        )
        widest = [extend(*side, EDIT_COSTS[1]) for side in sides]
        if p - x + widest[0][0] + widest[1][0] < least_words:
            continue
        # An end without edits is the same at any cost.
        ends = [w if w[0] == w[1] == w[2] else extend(*side, EDIT_COSTS[0]) for w, side in zip(widest, sides)]
        if p - x + ends[0][0] + ends[1][0] < least_words:
            ends = widest
        (left, other_left, before), (right, other_right, after) = ends
        equal = before + SEED_WORDS + after + sum(common(a[i:k], b[j:m]) for (i, j), (k, m) in zip(chain, chain[1:]))
        share = equal / max(p + right - x + left, q + other_right - y + other_left)
        if share >= similarity:
            yield x - left, p + right, y - other_left, q + other_right, share
        elif len(chain) > 1:
            gaps = [k - i + m - j for (i, j), (k, m) in zip(chain, chain[1:])]
            at = gaps.index(max(gaps)) + 1
            waiting += [chain[:at], chain[at:]]


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Every passage that a document shares with another one, its source.

    Returns key, doc_id, first_word, end_word, source_id, source_first_word,
    source_end_word and similarity; words count from 0, split at white space.
    Of the documents that hold a passage, one is no more than the source of
    the others.  Case and punctuation around words do not count.  Null,
    empty and short texts have no passages, and repeated rows count as one.
    """
    small_batches(docs.sparkSession)
    known = stored(profiles(docs), "profiles")
    links = seed_links(known).groupBy("key", "source").agg(
        F.collect_list("place").alias("places"), F.collect_list("source_place").alias("others")
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            keys, sources = (c.to_pylist() for c in batch.columns[:2])
            for key, source, links in zip(keys, sources, thinned(*batch.columns[2:])):
                rows += [(key, source, *near) for near in neighbours(sorted(chains(links)))]
            ints = pa.list_(pa.list_(pa.int32()))
            kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4, ints, ints]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, kinds)], columns)

    columns = ["key", "source", "own_first", "own_end", "other_first", "other_end", "places", "others"]
    kinds = ["long", "long", *["int"] * 4, *["array<array<int>>"] * 2]
    chained = stored(links.mapInArrow(chain, ", ".join(f"{n} {k}" for n, k in zip(columns, kinds))), "chains")

    def between(name: str) -> F.Column:
        """The words around a row's chains."""
        first = F.col(f"{name}_first")
        return F.substring("words", first * 2 + 1, (F.col(f"{name}_end") - first) * 2).alias(name)

    texts = known.select("key", "doc_id", "words")
    own = chained.join(texts, "key").select("key", "doc_id", *columns[1:], between("own"))
    both = own.join(texts.select(F.col("key").alias("source"), F.col("doc_id").alias("source_id"), "words"), "source").select(
        "key", "doc_id", "source_id", "places", "others", "own", "own_first", between("other"), "other_first"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, known = [], {}
            for key, doc, source, places, others, own, own_first, other, other_first in zip(*(c.to_pylist() for c in batch.columns)):
                for chain in map(list, map(zip, places, others)):
                    # Repeated words give the same alignment at each of their places.
                    first, other_start = max(chain[0][0] - MARGIN, own_first), max(chain[0][1] - MARGIN, other_first)
                    a = own[2 * (first - own_first) : 2 * (chain[-1][0] + SEED_WORDS + MARGIN - own_first)]
                    b = other[2 * (other_start - other_first) : 2 * (chain[-1][1] + SEED_WORDS + MARGIN - other_first)]
                    moved = tuple((p - first, q - other_start) for p, q in chain)
                    if (a, b, moved) not in known:
                        words = np.frombuffer(a, "<u2").tolist(), np.frombuffer(b, "<u2").tolist()
                        known[a, b, moved] = list(similar_parts(*words, list(moved), least_words, similarity))
                    for i, j, k, m, equal in known[a, b, moved]:
                        rows.append((key, doc, i + first, j + first, source, k + other_start, m + other_start, equal))
            kinds = [pa.int64(), batch.column(1).type, pa.int32(), pa.int32(), batch.column(2).type, pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, kinds)], names
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["key", "doc_id", "first_word", "end_word", "source_id", "source_first_word", "source_end_word", "similarity"]
    kinds = ["long", kind, "int", "int", kind, "int", "int", "double"]
    return both.mapInArrow(compare, ", ".join(f"{n} {k}" for n, k in zip(names, kinds))).distinct()


def without(text: str | None, spans: list[dict] | None) -> str | None:
    """The text without the words of the spans (first_word, end_word) and the white space after them."""
    if not text or not spans:
        return text
    starts = [m.start() for m in re.finditer(r"\S+", text)] + [len(text)]
    kept, at = [], 0
    for first, end in sorted((s["first_word"], s["end_word"]) for s in spans):
        kept.append(text[at : starts[first]] if starts[first] > at else "")
        at = max(at, starts[end])
    return "".join(kept) + text[at:]


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that stay in their source document.

    Documents of which no word is left go.  A column n_chars follows the text.
    """
    spans = repeated_passages(docs).groupBy("key").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), document_key(docs).alias("row_key"))
    joined = rows.join(spans, F.col("row_key") == F.col("key"), "left")
    cut = F.udf(without, "string", useArrow=True)
    text = F.when(F.col("spans").isNotNull(), cut("row.text", "spans")).otherwise(F.col("row.text"))
    changed = joined.withColumn("new_text", text).where(F.col("spans").isNull() | F.col("new_text").rlike(r"\S"))
    columns = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        size = F.length("new_text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(size)
    return changed.select(*(columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
