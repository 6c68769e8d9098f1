"""Find benchmark passages in training text, by binary search in suffix arrays of its words.

Each task lays the words of its documents into shards and sorts all their suffixes.
Every suffix of a benchmark item is then searched in every shard: word by word the
range of training suffixes that begin like it narrows. The range left after a full
window of words holds all places where the window occurs; the last range before it
empties holds the longest verbatim match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import free_name, returning_memory, settled, table
from landfall.llm.shingles import SLICE_BYTES, word_hashes

#: Words that are sorted together; two ranks and a place in a shard this large fit into one number.
SHARD_WORDS = (1 << 21) - 2
#: Bytes of benchmark text that one pass over the documents searches for.
PASS_BYTES = 32 << 20

#: Words are runs of letters A-Z, digits and all characters beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
for _first, _last in ("09", "AZ", "az"):
    _IN_WORD[ord(_first) : ord(_last) + 1] = True
_IN_WORD[128:] = True

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string())), ("longest", pa.int64())])
_FOUND_TYPE = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>, longest: bigint>"


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts one after another, and where each text's words begin; a last entry ends them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    words, firsts, at, seen = [], [np.zeros(1, np.int64)], 0, 0
    while at < len(texts):
        to = min(max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1), len(texts))
        if offsets[to] > offsets[at]:
            own, first = word_hashes(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], _IN_WORD)
        else:
            own, first = np.zeros(0, np.uint64), np.zeros(to - at + 1, np.int64)
        words.append(own)
        firsts.append(first[1:] + seen)
        at, seen = to, seen + len(own)
    return np.concatenate([*words, np.zeros(0, np.uint64)]), np.concatenate(firsts)


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The order of keys of at most 63 bits; where their places fit beside ``bits`` bits, both are sorted as one number."""
    own = int(len(keys)).bit_length()
    if bits + own > 63:
        return np.argsort(keys)
    return np.sort((keys << own) | np.arange(len(keys))) & ((1 << own) - 1)


def _ranks(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Places of the keys among the distinct ones, from 1."""
    ordered = keys[order]
    new = np.ones(len(keys), dtype=np.int64)
    new[1:] = ordered[1:] != ordered[:-1]
    ranks = np.empty_like(new)
    ranks[order] = np.cumsum(new)
    return ranks


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in the order of at least their first ``depth`` words, and the words' own ranks.

    In each turn the ranks of two runs of words make the rank of a run twice as long.
    """
    order = np.argsort(words)
    own = rank = _ranks(words, order)
    bits, known = int(len(words)).bit_length(), 1
    while known < depth and len(words) and rank[order[-1]] < len(words):
        key = rank << bits
        key[: max(0, len(rank) - known)] |= rank[known:]
        order = _order(key, 2 * bits)
        rank, known = _ranks(key, order), known * 2
    return order, own


@dataclass
class Passages:
    """Words of benchmark items one after another, each word's item and the item's end; names are in order."""

    words: np.ndarray
    item: np.ndarray
    end: np.ndarray
    names: np.ndarray

    @staticmethod
    def of(texts: list[str | None], names: list[str | None]) -> Passages:
        words, firsts = text_words(pa.array(texts, pa.string()))
        known, number = np.unique(np.array(["" if x is None else x for x in names], dtype=object), return_inverse=True)
        lengths = np.diff(firsts)
        return Passages(words, np.repeat(number, lengths), np.repeat(firsts[1:], lengths), known)


def _spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each low to before its high."""
    n = high - low
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())


def _narrowed(ranks: np.ndarray, suffixes: np.ndarray, low: np.ndarray, high: np.ndarray, at: int,
              wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each range of suffixes whose word ``at`` has the wanted rank."""
    found = []
    for beyond in (0, 1):
        a, b = low.copy(), high.copy()
        while (open_ := np.flatnonzero(a < b)).size:
            middle = (a[open_] + b[open_]) >> 1
            less = ranks[suffixes[middle] + at] < wanted[open_] + beyond
            a[open_[less]], b[open_[~less]] = middle[less] + 1, middle[~less]
        found.append(a)
    return found[0], found[1]


def search_shard(words: np.ndarray, document: np.ndarray, passages: Passages, window: int):
    """Search every suffix of the passages in one shard of training words.

    A word 0 ends each document, whose number ``document`` gives for each word. Returns
    which words lie in a window's occurrence, the pairs of document and item that share
    a window as two arrays, and for each word the longest match that begins there.
    """
    length, at = passages.end - np.arange(len(passages.words)), np.arange(len(passages.words))
    whole = np.bincount(passages.end, minlength=1)[passages.end]
    need = np.minimum(window, whole)
    suffixes, ranks = suffix_array(words, max(window, int(length.max(initial=0))))
    vocabulary = np.sort(words)
    vocabulary = vocabulary[np.append(True, vocabulary[1:] != vocabulary[:-1])]
    wanted = np.minimum(np.searchsorted(vocabulary, passages.words), len(vocabulary) - 1)
    wanted = np.where(vocabulary[wanted] == passages.words, wanted + 1, 0)

    edges, longest, pairs = np.zeros(len(words) + 1, np.int64), np.zeros(len(words), np.int64), [np.zeros(0, np.int64)]
    at = at[length >= need]
    low, high, depth = np.zeros(len(at), np.int64), np.full(len(at), len(words)), 0

    def keep_longest(low, high):
        first = np.unique(low, return_index=True)[1]  # ranges of one depth are equal or apart
        longest[suffixes[_spread(low[first], high[first])]] = depth

    while len(at):
        known = wanted[at + depth] > 0
        a, b = _narrowed(ranks, suffixes, low, np.where(known, high, low), depth, wanted[at + depth])
        left = (depth >= need[at]) & (b - a < high - low)
        keep_longest(low[left], high[left])
        at, low, high, depth = at[a < b], a[a < b], b[a < b], depth + 1
        found = need[at] == depth
        if found.any():
            _, first, own = np.unique(low[found], return_index=True, return_inverse=True)
            starts, ends = low[found][first], high[found][first]
            places = suffixes[_spread(starts, ends)]
            edges[places] += 1
            edges[places + depth] -= 1
            # Documents of each range, then the items that the range belongs to.
            held = np.unique(np.repeat(np.arange(len(starts)), ends - starts) * len(words) + document[places])
            of_range = np.unique(own * len(passages.names) + passages.item[at[found]])
            bounds = np.searchsorted(of_range, np.arange(len(starts) + 1) * len(passages.names))
            range_, doc = held // len(words), held % len(words)
            items = of_range[_spread(bounds[range_], bounds[range_ + 1])] % len(passages.names)
            pairs.append(np.unique(np.repeat(doc, np.diff(bounds)[range_]) * len(passages.names) + items))
        over = at + depth == passages.end[at]
        keep_longest(low[over], high[over])
        at, low, high = at[~over], low[~over], high[~over]
    both = np.unique(np.concatenate(pairs))
    return np.cumsum(edges[:-1]) > 0, both // max(1, len(passages.names)), both % max(1, len(passages.names)), longest


def _search_texts(texts: pa.Array, passages: Passages, window: int, before: pa.Array | None) -> pa.Array:
    """What the passages share with each text, added to what an earlier pass found."""
    words, firsts = text_words(texts)
    spans, items, longest = [[] for _ in texts], [[] for _ in texts], np.zeros(len(texts), np.int64)
    at = 0
    while at < len(texts) and len(passages.words):
        to = min(max(at + 1, int(np.searchsorted(firsts + np.arange(len(firsts)), firsts[at] + at + SHARD_WORDS, "right")) - 1), len(texts))
        lengths = np.diff(firsts[at : to + 1])
        document = np.repeat(np.arange(to - at), lengths + 1)
        shard = np.zeros(len(document), np.uint64)
        place = np.arange(firsts[at], firsts[to]) - firsts[at]
        shard[place + np.repeat(np.arange(to - at), lengths)] = words[firsts[at] : firsts[to]]
        begin = np.cumsum(lengths + 1) - lengths - 1
        hit, doc, item, match = search_shard(shard, document, passages, window)
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        for a, b in edge.reshape(-1, 2).tolist():
            spans[at + document[a]].append((a - int(begin[document[a]]), b - int(begin[document[a]])))
        for d, i in zip(doc.tolist(), item.tolist()):
            items[at + d].append(passages.names[i])
        np.maximum.at(longest, at + document, match)
        at = to
    if before is not None:
        for k, old in enumerate(before.to_pylist()):
            if old["spans"]:
                spans[k], items[k] = _joined([(s["start"], s["end"]) for s in old["spans"]] + spans[k]), sorted({*old["items"], *items[k]})
                longest[k] = max(longest[k], old["longest"])
    rows = [{"n_words": n, "spans": [{"start": a, "end": b} for a, b in s], "items": i, "longest": m}
            for n, s, i, m in zip(np.diff(firsts).tolist(), spans, items, longest.tolist())]
    return pa.array(rows, _FOUND)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def with_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, item_column: str = "item_id",
                           text_column: str = "text", into: str = "overlap") -> DataFrame:
    """Add to each document what it shares with benchmark items.

    New column ``into``: a struct of n_words, spans (runs of words, from start to before
    end, that lie in occurrences of ``window`` consecutive words of an item), items
    (names of those items, sorted) and longest (words of the longest verbatim match).
    An item with fewer words counts as one window, one without any as none. Case of A-Z
    and everything between words is ignored. A null text has no words. Items that share
    a name count as one; a null name is an empty one. All other columns and all rows of
    ``docs`` stay as they are.

    Documents aren't shuffled. Each pass over them searches for up to ``PASS_BYTES`` of
    benchmark text, which is sent to all tasks; longer benchmarks take several passes.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("name"), F.col(text_column).alias("text")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    rows = docs
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(passes)) == k).orderBy("name", "text").toPandas()
        rows = _searched(rows, Passages.of(own["text"].tolist(), own["name"].tolist()), window, text_column, into, k > 0)
        if passes > 1:
            rows = settled(rows)
    return rows


def _searched(docs: DataFrame, passages: Passages, window: int, text_column: str, into: str, again: bool) -> DataFrame:
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            columns = batch.columns
            before = columns.pop() if again else None
            found = _search_texts(batch.column(place), passages, window, before)
            yield pa.RecordBatch.from_arrays([*columns, found], [*batch.schema.names[: len(columns)], into])

    return docs.mapInArrow(returning_memory(run), (docs.drop(into) if again else docs).withColumn(into, F.lit(None).cast(_FOUND_TYPE)).schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no window of words with a benchmark item, with all their columns."""
    into = free_name(docs, "overlap")
    return with_benchmark_overlap(docs, benchmark, into=into, **options).where(F.size(F.col(into)["spans"]) == 0).drop(into)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in passages of ten benchmark words."""
    found = with_benchmark_overlap(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    words = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "overlap.n_words", words.alias("n_hit"), F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"), (words > 0).alias("contaminated"),
                        F.col("overlap.longest").alias("longest_match"))
