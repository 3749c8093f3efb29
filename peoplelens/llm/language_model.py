"""Language-model scores of whole documents, learned from the corpus itself.

The model gives a word w after the words u v the probability

    (count of u v w + M * p(w | v)) / (count of u v + M)
    p(w | v) = (count of v w + m * p(w)) / (count of v + m)
    p(w) = (count of w + 1) / (all tokens + distinct tokens + 1)

If v is common, m grows with its count, and M with the count of u v that chance would
give, since frequent words are followed by many others; neither is below PRIOR.  If v
is rare, m is PRIOR and M is m + count of v.  Only the first word of a text, which has
no two words before it, is scored by p(w | v).

The logarithm is a term that depends on all three words and one that depends on
u v, so the words can be dealt out by hash: each partition builds tries of its
words, scores their places in all documents, and the terms are added up per
document.  With that M the count of a rare v cancels out of the term of u v w, so only
the counts of common words have to be known everywhere.  Words so
frequent that they would fill a partition are dealt out by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelens.llm.ngram_trie import NgramTrie
from peoplelens.llm.words import BLANKS, cut_words, mix, slices

#: Least weight of the probability in a shorter context, and its growth with the context's count.
PRIOR, GROWTH = 40.0, 0.9
#: Words with more than one in this many tokens are common: their counts are known to every task.
COMMON = 65000
_SLICE = 8 << 20
#: Tokens whose words make up one partition, about.
PART = 2 << 20
#: Hashes that stand for the end of a text and for the place before its first word.
END, START = np.uint64(1), np.uint64(2)


class Common:
    """The common words and the place before a text's first word, with their counts.

    As contexts, words go by numbers: a common word by its place here, any other
    by 32 bits of its hash, which are never below 65536.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, texts: int, total: int, prior: float) -> None:
        words, counts = np.append(words, START), np.append(counts, texts)
        self.words, self.counts = np.sort(words), np.append(counts[np.argsort(words)], 0).astype(float)
        self.start, self.total, self.prior = int(np.searchsorted(self.words, START)), max(1, total), prior

    def numbers(self, words: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, np.maximum(mix(words) >> np.uint64(32), np.uint64(65536)).astype(np.int64)).astype(np.uint32)

    def count(self, numbers: np.ndarray) -> np.ndarray:
        """Their counts, 0 for words that aren't common."""
        return self.counts[np.minimum(numbers, len(self.words))]

    def rare(self, numbers: np.ndarray) -> np.ndarray:
        """Whether their counts are known only where their own places are."""
        return numbers >= len(self.words)

    def weight(self, last: np.ndarray) -> np.ndarray:
        """m of the formula."""
        return np.maximum(self.prior, self.count(last) ** GROWTH)

    def pair_weight(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """M of the formula, and m for a rare ``last``."""
        return np.maximum(self.prior, (self.count(first) * self.count(last) / self.total) ** GROWTH)


def _pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bytes for each number; those that need more follow in a list of their own."""
    return np.minimum(numbers, 65535).astype(np.uint16), numbers[numbers >= 65535]


def _unpack(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    numbers = short.astype(np.uint32)
    numbers[short == 65535] = long
    return numbers


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with an end after each text, and the text of each."""
    words = cut_words(column, BLANKS)
    return np.insert(words.hashes(), words.first[1:], END), np.repeat(np.arange(len(column)), words.counts + 1)


#: What is added up per text, and how it is packed.
_SUMS = {"known": np.uint32, "base": np.float64, "score": np.float64}


def _row_kind(texts: int) -> type:
    """The type that numbers so many texts."""
    return np.uint16 if texts < 65536 else np.uint32


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens, slice by slice, with their counts in the training texts (n) and in all."""
    for batch in batches:
        for row, part in slices(batch.column("text"), _SLICE):
            learn = np.asarray(batch.column("learn").slice(row, len(part)).cast(pa.uint8()))
            word, text = tokens(part)
            words, which, places = np.unique(word, return_inverse=True, return_counts=True)
            n = np.bincount(which, learn[text], len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(places)], names=["word", "n", "places"])


def _deal(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, partitions: int, common: Common) -> Iterator[pa.RecordBatch]:
    """The places of all tokens, packed into one row per slice and partition."""
    high, parts = np.uint64(32), np.uint64(partitions)
    places = count(TaskContext.get().partitionId() << 32)  # tells slices with the same ids apart
    for batch in batches:
        for row, part in slices(batch.column("text"), _SLICE):
            ids = np.asarray(batch.column("id").slice(row, len(part)))
            learn = np.asarray(batch.column("learn").slice(row, len(part)).cast(pa.uint8()))
            word, text = tokens(part)
            before = np.concatenate([[START], word[:-1]])
            before[np.searchsorted(text, np.arange(len(part)))] = START
            before = common.numbers(before)
            earlier = np.concatenate([before[:1], before[:-1]])
            # one sort brings the words of a partition together, and within it the places of a word
            deal = mix(word)
            many = np.flatnonzero(np.isin(word, frequent))
            target = ((mix(word[many] ^ before[many].astype(np.uint64)) >> high) * parts) >> high
            deal[many] = ((target << high) + parts - np.uint64(1)) // parts << high | word[many] & np.uint64(0xFFFFFFFF)
            order = np.argsort(deal)
            word, text, before, earlier, target = word[order], text[order], before[order], earlier[order], ((deal[order] >> high) * parts) >> high
            name = int(mix(mix(np.array([next(places)], np.uint64)) + np.uint64(len(ids)) + mix(ids.view(np.uint64) * np.uint64(3) + np.arange(len(ids), dtype=np.uint64)).sum())[0]) >> 1
            edge = np.searchsorted(target, np.arange(partitions + 1, dtype=np.uint64))
            sizes = np.bincount(text, minlength=len(ids))
            for k in np.flatnonzero(np.diff(edge)):
                some = slice(edge[k], edge[k + 1])
                turns = np.flatnonzero(np.concatenate([[True], np.diff(word[some]) != 0]))
                own, runs = word[some][turns], np.diff(np.append(turns, edge[k + 1] - edge[k]))
                present = np.bincount(text[some], minlength=len(ids)) > 0  # only texts with a word in this partition are sent to it
                rows, texts = np.flatnonzero(present), (np.cumsum(present) - 1)[text[some]]
                once = len(ids) if edge[k] == 0 else 0  # ids and sizes travel with the slice's first part only
                packed = [ids[:once], sizes[:once].astype(np.uint32), rows.astype(_row_kind(len(ids))), learn[rows], own, runs.astype(np.uint32), texts.astype(_row_kind(len(rows))), *_pack(before[some]), *_pack(earlier[some][before[some] != common.start])]
                yield pa.RecordBatch.from_arrays([pa.array([int(k)]), pa.array([name]), *(pa.array([x.tobytes()], pa.binary()) for x in packed)], names=["part", "slice", "ids", "sizes", "rows", "learn", "words", "runs", "texts", "before", "before_long", "earlier", "earlier_long"])


_DEALT = "part bigint, slice bigint, ids binary, sizes binary, rows binary, learn binary, words binary, runs binary, texts binary, before binary, before_long binary, earlier binary, earlier_long binary"


def _terms(words: np.ndarray, seen: np.ndarray, own: np.ndarray, unknown: float, word: np.ndarray, before: np.ndarray, earlier: np.ndarray, learn: np.ndarray, common: Common) -> np.ndarray:
    """The term of each place of some words: ``word`` counts in ``words``, ``before`` and ``earlier`` are numbers of contexts."""
    high, low = np.uint64(32), np.uint64(0xFFFFFFFF)
    # distinct pairs and triples, how often they were learned, and their values relative to the context's weight
    pairs, pair = np.unique(word.astype(np.uint64) << high | before, return_inverse=True)
    last, context = (pairs >> high).astype(np.int64), (pairs & low).astype(np.uint32)
    pair_seen, weight = np.bincount(pair[learn], minlength=len(pairs)), common.weight(context)
    pair_log = np.log10(pair_seen / weight + own[last])
    share = np.log10(weight / (common.count(context) + weight))  # turns such a value into log10 p(w | v)
    deep = np.flatnonzero(before != common.start)
    triples, triple = np.unique(pair[deep].astype(np.uint64) << high | earlier[deep], return_inverse=True)
    inner, outer = (triples >> high).astype(np.int64), (triples & low).astype(np.uint32)
    triple_seen, triple_weight = np.bincount(triple[learn[deep]], minlength=len(triples)), common.pair_weight(outer, context[inner])
    triple_log = np.log10(triple_seen / triple_weight + 10 ** (pair_log + share)[inner])

    below = lambda above, places, numbers, kept: (np.cumsum(above > 0) - 1)[places[kept]].astype(np.uint64) << high | numbers[kept]
    known, pair_known, triple_known = (np.flatnonzero(x) for x in (seen, pair_seen, triple_seen))
    trie = NgramTrie(words[known], np.log10(own[known]), [
        (below(seen, last, context, pair_known), pair_log[pair_known]),
        (below(pair_seen, inner, outer, triple_known), triple_log[triple_known]),
    ])

    found = trie.find_words(words)
    found_pair = trie.find(1, found[last], context)
    found_triple = trie.find(2, found_pair[inner], outer)
    by_pair = trie.log10(1, found_pair, trie.log10(0, found, unknown)[last])
    by_triple = trie.log10(2, found_triple, (by_pair + share)[inner])
    # a word's places are contexts of the next word, too
    number = common.numbers(words)[last]
    as_context = np.log10(pair_seen + np.where(common.rare(number), seen[last] + common.prior, common.pair_weight(context, number)))
    as_context[words[last] == END] = 0
    score = (by_pair + np.log10(weight))[pair]
    score[deep] = (by_triple + np.log10(triple_weight))[triple]
    return score - as_context[pair]


def _score(rows: pd.DataFrame, counts: dict[int, int], total: int, distinct: int, common: Common, block: int) -> pd.DataFrame:
    """Per slice: each text's known tokens and terms from one partition's words, those of about ``block`` tokens to a trie."""
    get = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in rows[name]])
    sizes = [len(x) for x in rows["learn"]]
    first = np.cumsum([0, *sizes])
    words, word = np.unique(get("words", np.uint64), return_inverse=True)
    word = np.repeat(word.astype(np.uint32), get("runs", np.uint32))
    text = np.concatenate([np.frombuffer(x, _row_kind(n)).astype(np.int32) + np.int32(a) for x, n, a in zip(rows["texts"], sizes, first)])
    learn = get("learn", np.uint8)[text] > 0
    before = _unpack(get("before", np.uint16), get("before_long", np.uint32))
    earlier = np.zeros_like(before)
    earlier[before != common.start] = _unpack(get("earlier", np.uint16), get("earlier_long", np.uint32))

    seen = np.bincount(word[learn], minlength=len(words))
    for k, w in enumerate(words.view(np.int64).tolist()):
        if w in counts:  # dealt out by pair, so counted elsewhere too
            seen[k] = counts[w]
    own = (seen + 1) / (total + distinct + 1)
    add = lambda x, places=slice(None): np.bincount(text[places], x, first[-1])
    sums = {"known": add((seen > 0)[word]), "base": add(np.log10(own)[word]), "score": np.zeros(first[-1])}
    # one trie at a time is in memory
    turn = np.cumsum(np.bincount(word, minlength=len(words))) // block
    edges = [0, *(np.flatnonzero(np.diff(turn)) + 1), len(words)]
    for a, b in zip(edges, edges[1:]):
        some = np.flatnonzero((word >= a) & (word < b))
        terms = _terms(words[a:b], seen[a:b], own[a:b], -np.log10(total + distinct + 1), word[some] - np.uint32(a), before[some], earlier[some], learn[some], common)
        sums["score"] += add(terms, some)
    packed = {name: [x[a:b].astype(kind).tobytes() for a, b in zip(first, first[1:])] for (name, x), kind in zip(sums.items(), _SUMS.values())}
    return pd.DataFrame({name: rows[name] for name in ("slice", "ids", "sizes", "rows")} | packed)


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    """The sums of each text of a slice over all partitions that hold words of it."""
    joined = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in parts[name]])
    ids = joined("ids", np.int64)
    text = joined("rows", _row_kind(len(ids)))
    return pd.DataFrame({"id": ids, "tokens": joined("sizes", np.uint32)} | {name: np.bincount(text, joined(name, kind), len(ids)) for name, kind in _SUMS.items()})


def score_documents(docs: DataFrame, learn: str, key: str = "doc_id", text: str = "text", prior: float = PRIOR, part: int = PART) -> DataFrame:
    """Log10 probabilities of every document under a model of those for which the SQL condition ``learn`` holds.

    Words are lower-cased (A-Z) and separated by blanks; every text ends with
    an end token, so a null or empty text has one token.  Returns (``key``,
    n_tokens, n_known, train_tokens, base_score, score): ``base_score`` is the
    log10 probability by single tokens, ``score`` by the model.  ``key`` must be
    a whole number; rows without one are left out.  If ``learn`` is null for a
    row, it isn't learned from.  ``part`` is about the number of tokens whose words
    are held in memory together.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn")).filter("id IS NOT NULL")
    counts = rows.select("text", "learn").mapInArrow(_count, "word bigint, n bigint, places bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("places").alias("places")).persist()
    total, distinct, places = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.coalesce(F.sum("places"), F.lit(0))).first()
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), places // part + 1)
    known = counts.filter(F.col("n") * COMMON > total).select("word", "n").toPandas()  # fewer than COMMON words
    words, n = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    frequent = dict(zip(*(x[n * 4 * partitions > total].tolist() for x in (words, n))))
    ends = counts.filter(F.col("word") == int(END)).select("n").first()
    counts.unpersist()
    common = Common(words.view(np.uint64), n, ends["n"] if ends else 0, total, prior)
    start = float(np.log10(common.counts[common.start] + common.weight(np.array([common.start]))[0]))

    hot = np.array(sorted(frequent), dtype=np.int64).view(np.uint64)
    dealt = rows.mapInArrow(lambda batches: _deal(batches, hot, partitions, common), _DEALT)
    terms = dealt.groupBy("part").applyInPandas(lambda rows: _score(rows, frequent, total, distinct, common, max(1, part // 4)), "slice bigint, ids binary, sizes binary, rows binary, known binary, base binary, score binary")
    sums = terms.groupBy("slice").applyInPandas(_add_up, "id bigint, tokens bigint, known double, base double, score double")
    return sums.select(
        F.col("id").alias(key),
        F.col("tokens").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (F.col("score") - F.lit(start)).alias("score"),
    )
