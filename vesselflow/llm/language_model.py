"""Score texts with a log-bilinear language model learned from the corpus.

The model predicts each word from the one before it. Each frequent word is a class and
all others share one. The classes have a vector as context and one as word; the product
of the two, plus a bias, says how much likelier a word is after a context than anywhere,
and the sum over all classes normalises it. Within the shared class, words have their
smoothed share of the counts, so every text has a proper probability, unseen words
included. The number of classes grows with the square root of the corpus, as its
vocabulary does, so the sums for all contexts take time in proportion to the corpus.

Word counts and counts of neighbouring classes are summed over all training documents
by Spark; only pairs that occur are stored. The vectors are fitted to them by
noise-contrastive estimation with sampled noise words: those of the contexts while those
of the words stay as they are, then the other way round. Each vector then depends on
its own pairs only, so Spark fits them in parallel.

Defined results: a missing or empty text is just its end; equal rows get equal scores;
an empty table gives an empty result; texts are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.llm.words import hash_words, in_pieces

END, OTHERS = 0, 1  # the classes of the end of a text and of all words without their own
LEAST_OWN = 510  # words with a class of their own, if there are so many
OWN_PER_ROOT = 4  # such words for the square root of the number of all words
DIMENSIONS = 16
NOISE = 10  # noise words for each true one
SAMPLES = 512  # noise words drawn for each round, weighted to make up that number
ROUNDS, STEPS = 3, 12
PRIOR = 5.0  # pairs that the pull of each vector towards zero weighs as much as
CHUNK = 1 << 17  # pairs or tokens whose vectors are held at once
# A word is looked up in every worker if it makes up at least this part of all words.
# So there are at most 4 million of them (64 MB), whatever the corpus.
FREQUENT = 4_000_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [hash_words(piece.column(0)).hashes for piece in in_pieces(batch, 0)]
        words, counts = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


class Lexicon:
    """The counts of frequent words and the classes of the most frequent ones."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        # Words begin at the place of their leading bits. With twice as many places as words,
        # few of them lie behind others there.
        self.shift = np.uint64(63 - max(4, len(words).bit_length()))
        self.places = np.searchsorted(self.words >> self.shift, np.arange((1 << (64 - int(self.shift))) + 1, dtype=np.uint64)).astype(np.int32)
        top = np.lexsort((self.words, -self.counts))[: max(LEAST_OWN, int(OWN_PER_ROOT * counts.sum() ** 0.5))]
        self.classes = np.full(len(words), OTHERS, np.int32)
        self.classes[top] = np.arange(2, len(top) + 2)
        self.class_counts = np.concatenate(([0, 0], self.counts[top]))

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count (0 for words not here) and the class of each word."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), OTHERS, np.int32)
        at = self.places[hashes >> self.shift]
        last = len(self.words) - 1
        before = np.flatnonzero(self.words[np.minimum(at, last)] < hashes)
        while len(before):
            at[before] += 1
            before = before[(at[before] <= last) & (self.words[np.minimum(at[before], last)] < hashes[before])]
        at = np.minimum(at, last)
        here = self.words[at] == hashes
        return np.where(here, self.counts[at], 0), np.where(here, self.classes[at], OTHERS).astype(np.int32)


def with_ends(values: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """The values of all words, with that of the end after each text's."""
    return np.insert(values, offsets[1:], end)


def contexts_of(classes: np.ndarray) -> np.ndarray:
    """The class before each token; the first follows an end."""
    return np.concatenate(([END], classes[:-1])).astype(classes.dtype)


def fit_rows(own: np.ndarray, starts: np.ndarray, others: np.ndarray, counts: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """The rows of `own` fitted to their pairs: those of row i begin at starts[i] and have
    the rows `others` on the other side. The last column of a row is its bias."""
    own, sums = own.copy(), np.add.reduceat(counts, starts)
    row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(counts))))
    with_one = lambda rows: np.concatenate((rows[:, :-1], np.ones((len(rows), 1), np.float32)), axis=1)
    pairs, drawn = with_one(others), with_one(noise)
    is_true = lambda scores: 1 / (1 + np.exp(np.log(np.float32(NOISE)) - scores))
    mean, square = np.zeros_like(own), np.zeros_like(own)
    for step in range(1, STEPS + 1):
        missed = counts * (1 - is_true(np.einsum("ij,ij->i", own[row], pairs) + others[:, -1]))
        taken = is_true(own @ drawn.T + noise[:, -1]) * (NOISE * sums / len(noise))[:, None]
        up = np.add.reduceat(missed[:, None] * pairs, starts) - taken @ drawn - PRIOR * own
        up /= (sums + PRIOR)[:, None]
        mean += 0.2 * (up - mean)
        square += 0.1 * (up * up - square)
        own += 0.22 * (1 - step / (STEPS + 1)) * (mean / (1 - 0.8**step)) / (np.sqrt(square / (1 - 0.9**step)) + 1e-6)
    return own


def fit_side(groups: DataFrame, own: np.ndarray, other: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """The vectors of one side, fitted to those of the other. groups: class, others (the
    classes it is paired with) and counts."""
    shared = groups.sparkSession.sparkContext.broadcast((own, other, noise))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, other, noise = shared.value
        for batch in batches:
            at = 0
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
            while at < len(batch):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + CHUNK, "right")))
                part = batch.slice(at, to - at)
                classes, others = part.column(0).to_numpy(), part.column(1).flatten().to_numpy()
                starts = np.concatenate(([0], ends[at : to - 1] - before))
                fitted = fit_rows(own[classes], starts, other[others], part.column(2).flatten().to_numpy().astype(np.float32), other[noise])
                vectors = pa.FixedSizeListArray.from_arrays(pa.array(fitted.ravel()), fitted.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([part.column(0), vectors], names=["class", "vector"])
                at = to

    found = groups.mapInArrow(fit, "class int, vector array<float>").toArrow().combine_chunks()
    fitted = own.copy()
    if len(found):
        fitted[found["class"].to_numpy()] = found["vector"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    shared.destroy()
    return fitted


class Model:
    """Vectors of contexts and words, and the logarithm of each class's share."""

    def __init__(self, context: np.ndarray, word: np.ndarray, share: np.ndarray):
        self.context, self.word = np.ascontiguousarray(context[:, :-1]), np.ascontiguousarray(word[:, :-1])
        self.bias = (word[:, -1] + np.log(share)).astype(np.float32)
        self.sums = np.zeros(len(share))

    def log_sums(self, classes: np.ndarray) -> np.ndarray:
        """The logarithm of the sum over all words after each of these contexts."""
        size, out = max(1, (1 << 22) // len(self.bias)), []
        for at in range(0, len(classes), size):
            scores = self.context[classes[at : at + size]] @ self.word.T + self.bias
            top = scores.max(axis=1, keepdims=True)
            out.append(top[:, 0] + np.log(np.exp(scores - top).sum(axis=1, dtype=np.float64)))
        return np.concatenate(out) if out else np.zeros(0)

    def chances(self, tokens: np.ndarray) -> np.ndarray:
        """log10 probability of the class of each token after the one before it."""
        contexts, out = contexts_of(tokens), np.empty(len(tokens))
        for at in range(0, len(tokens), CHUNK):
            c, w = contexts[at : at + CHUNK], tokens[at : at + CHUNK]
            out[at : at + CHUNK] = np.einsum("ij,ij->i", self.context[c], self.word[w]) + self.bias[w] - self.sums[c]
        return out / np.log(10)


def train(pairs: DataFrame, class_counts: np.ndarray) -> Model:
    """The model for the counts n of the pairs of context and word."""
    spark = pairs.sparkSession
    pairs = pairs.groupBy("context", "word").agg(F.sum("n").alias("n")).checkpoint()
    sides = [
        pairs.groupBy(F.col(own).alias("class")).agg(F.collect_list(other).alias("others"), F.collect_list("n").alias("counts")).checkpoint()
        for own, other in (("context", "word"), ("word", "context"))
    ]
    share = (class_counts + 1) / (class_counts + 1).sum()
    rng = np.random.Generator(np.random.PCG64(3))
    context = np.zeros((len(share), DIMENSIONS + 1), np.float32)
    word = rng.normal(0, 0.5, context.shape).astype(np.float32)
    word[:, -1] = 0
    for _ in range(ROUNDS):
        context = fit_side(sides[0], context, word, rng.choice(len(share), SAMPLES, p=share))
        word = fit_side(sides[1], word, context, rng.choice(len(share), SAMPLES, p=share))
    model = Model(context, word, share)
    shared = spark.sparkContext.broadcast(model)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.log_sums(batch.column(0).to_numpy()))], names=["id", "total"])

    sums = spark.range(len(share)).mapInArrow(add_up, "id long, total double").toArrow()
    model.sums[sums["id"].to_numpy()] = sums["total"].to_numpy()
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score (of single words) and
    score (of the model), as log10 probabilities. A seventh of the documents, chosen by a
    checksum of their ids, is held out of training."""
    spark = docs.sparkSession
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), (checksum % 7 == 2).alias("held_out"))
    training = texts.where(~F.col("held_out")).select("text")

    counts = training.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    n_ends = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_train, n_distinct = n_words + n_ends, n_distinct + (n_ends > 0)
    frequent = counts.where(F.col("n") * FREQUENT >= n_words).toArrow()
    lexicon = Lexicon(frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy())
    shared = spark.sparkContext.broadcast(lexicon)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.zeros(0, np.int64)]
            for piece in in_pieces(batch, 0):
                words = hash_words(piece.column(0))
                classes = with_ends(shared.value.look_up(words.hashes)[1], words.offsets, END).astype(np.int64)
                pairs.append(contexts_of(classes) << 32 | classes)
            cells, counts = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array((cells >> 32).astype(np.int32)), pa.array(cells.astype(np.int32)), pa.array(counts),
            ], names=["context", "word", "n"])

    class_counts = lexicon.class_counts.copy()
    class_counts[[END, OTHERS]] = n_ends, n_words - class_counts.sum()
    fitted = spark.sparkContext.broadcast(train(training.mapInArrow(count_pairs, "context int, word int, n long"), class_counts))

    # Add-one counts of the words of the shared class, one unseen word included.
    own_class = lexicon.classes != OTHERS
    others_log = float(np.log10(n_words - int(lexicon.counts[own_class].sum()) + n_distinct - (n_ends > 0) - int(own_class.sum()) + 1))
    all_log, end_log = float(np.log10(n_train + n_distinct + 1)), float(np.log10(n_ends + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text: sums over the tokens whose counts are here, and the words still to look up."""
        for batch in (piece for whole in batches for piece in in_pieces(whole, 2)):
            words = hash_words(batch.column(2))
            counts, classes = shared.value.look_up(words.hashes)
            logs = np.log10(counts + 1.0)
            tokens = with_ends(classes, words.offsets, END)
            chances = fitted.value.chances(tokens)
            others = np.where(classes == OTHERS, logs - others_log, 0.0)
            starts = words.offsets[:-1] + np.arange(len(batch))
            sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[words.offsets])
            unknown = np.flatnonzero(counts == 0)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(words.offsets) + 1), pa.array(sums(counts > 0) + int(n_ends > 0)),
                pa.array(sums(logs) + end_log), pa.array(np.add.reduceat(chances, starts) + sums(others)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(unknown, words.offsets), pa.int32()), pa.array(words.hashes[unknown].view(np.int64))),
            ], names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "chances", "unknown"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.select("doc_id", "held_out", "text").mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, logs double, chances double, unknown array<long>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Rarer words are looked up by a join. None is frequent, so no key is hot.
    rare = scored.select("row", F.explode("unknown").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    rare_known, rare_logs = F.coalesce("rare_known", F.lit(0)), F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + rare_known).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_logs - F.col("n_tokens") * all_log).alias("base_score"), (F.col("chances") + rare_logs).alias("score"),
    )
