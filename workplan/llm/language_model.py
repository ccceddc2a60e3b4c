"""Log-probabilities of texts under a hierarchical Pitman-Yor model of the corpus.

The model predicts each word from the one before it, its context. Words fall
into classes by their hash:

    P(word | context) = P(class | context) * P(word | context, class)

The second factor is a hierarchy of Chinese restaurants: every context has one
for the words of a class, and all of them share the class's own restaurant as
their parent, whose base is uniform over the words seen and one unseen word.
Seating is sampled by Gibbs moves, which take the customers of a word up and seat them again,
and the predictive probabilities of several samples are averaged.

A class needs only its own words, so classes are sampled and scored side by
side. P(class | context) also has the total of the context below the line. As
the first word of a text follows its end, each token is the context of one
token, and these totals are the counts of the text's own words. Their number follows the corpus, so that
each holds about ``CLASS_TOKENS`` tokens at any size. A class is sent sums by
word and context for each block of documents, and returns their probabilities.
The documents stay with their block and are scored there, so those of a
frequent word never meet in one task.

Documents are told apart by their place in the input, so the table must give its
rows in the same order when a lost part is read again, as stored tables do.

Tokens are words (runs of characters other than space, tab and line breaks;
A-Z count as a-z) and one end per text. Null texts count as empty and have only
the end. Repeated rows count as often as they occur and get equal scores. With
nothing to learn from, every word is the unseen one and scores 0. An empty table gives an
empty result; other columns are not read and may have any name.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from workplan.session import checkpoint_dir

CLASS_TOKENS = 1_500_000
BLOCK = 4000  # documents that are cut into tokens together
HELD_PAIRS = 4_000_000  # pairs that a class holds before it adds them up
HELD_BYTES = 1 << 26  # what a class keeps of its blocks in memory; the rest waits in a temporary file
SWEEPS, SAMPLES = 4, 2  # Gibbs sweeps, of which the last ones are averaged
STRENGTH = 1.0
END = xxhash.xxh64_intdigest(b"\n")  # no word has a line break


def hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each token, the end last."""
    words = (text or "").encode().lower().split()
    return np.fromiter((*map(xxhash.xxh64_intdigest, words), END), np.uint64, len(words) + 1)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series eight further on."""
    product, y = x.copy(), x + 8
    for k in range(1, 8):
        product *= x + k
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + (1 - 1 / (30 * y * y)) / (12 * y) - np.log(product)


def draw_tables(customers: np.ndarray, strength: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables in a Chinese restaurant after so many customers, with one step for each table instead of each customer.

    How many customers join old tables before the next one opens is geometric, with a beta-distributed chance.
    """
    tables = np.ones(len(customers), np.int64)
    rows, seated = np.arange(len(customers)), np.ones(len(customers))
    while len(rows):
        stay = rng.beta(seated - discount * tables[rows], strength[rows] + discount * tables[rows])
        with np.errstate(divide="ignore"):
            seated = seated + 1 + np.floor(np.abs(np.log(rng.random(len(rows)))) / np.abs(np.log(stay)))
        more = seated <= customers[rows]
        rows, seated = rows[more], seated[more]
        tables[rows] += 1
    return tables


class Restaurants:
    """Customers and tables of (restaurant, word) pairs.

    Predictions need only the number of a pair's tables, not who sits where, so
    this number is what a Gibbs sweep draws anew, for all customers of a pair at once.
    """

    def __init__(self, customers: np.ndarray, restaurant: np.ndarray, rng: np.random.Generator) -> None:
        self.customers, self.restaurant, self.rng = customers, restaurant, rng
        once, twice = np.count_nonzero(customers == 1), np.count_nonzero(customers == 2)
        self.discount = float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))
        self.number = int(restaurant.max(initial=0)) + 1
        self.seated = np.bincount(restaurant, customers, self.number)
        self.several = np.flatnonzero(customers > 1)  # the others have one table whatever happens
        self.tables = (customers > 0).astype(np.int64)

    def sweep(self, base: np.ndarray) -> None:
        """All customers of each pair leave and are seated again, half of the pairs at a time."""
        half = self.rng.random(len(self.several)) < 0.5
        for rows in (self.several[half], self.several[~half]):
            opened = np.bincount(self.restaurant, self.tables, self.number)
            for k in range(0, len(rows), 200_000):  # bounds the memory of a move
                self.reseat(rows[k:k + 200_000], opened, base)

    def reseat(self, rows: np.ndarray, opened: np.ndarray, base: np.ndarray) -> None:
        """Draws the tables of these pairs given those of all others.

        In their restaurant, t tables weigh as much as in one of their own whose strength is ``room``,
        times ``base`` for each table. Large numbers that vary little are spread normally, with their mean
        about one above the likeliest. Others are proposed from a restaurant without ``base``, whose strength makes up for it, and
        accepted by Metropolis and Hastings' rule, in which the seatings cancel out.
        """
        d, customers, now, share = self.discount, self.customers[rows], self.tables[rows], base[rows]
        room = STRENGTH + d * (opened[self.restaurant[rows]] - now)
        likely, spread = np.ones(len(rows)), np.ones(len(rows))
        several = np.flatnonzero(share * room > 0.01)  # the others have one table nearly always
        likely[several], spread[several] = self.likeliest(customers[several], share[several], room[several])
        many = (likely >= 6) & (spread ** 2 <= 2 * likely)
        new = np.clip(np.rint(self.rng.normal(likely + 1, spread)), 1, customers).astype(np.int64)

        few = np.flatnonzero(~many)
        customers, now, share, room = customers[few], now[few], share[few], room[few]
        own = np.maximum(share * room - d * (1 - share) * likely[few], -0.9 * d)
        drawn = draw_tables(customers, own, d, self.rng)

        def fit(tables: np.ndarray) -> np.ndarray:
            return tables * np.log(share) + log_gamma(room / d + tables) - log_gamma(own / d + tables)

        # The strength depends on the others only, so a proposal doesn't depend on the state it may replace.
        new[few] = np.where(np.log(self.rng.random(len(few))) < fit(drawn) - fit(now), drawn, now)
        self.tables[rows] = new

    def likeliest(self, customers: np.ndarray, share: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest number of tables and its standard deviation.

        The ways to seat customers at t tables are the coefficients of a power series, which
        a saddle point z approximates; the likeliest t is found along z by halving.
        """
        d = self.discount
        low, high = np.full(len(customers), -60.0), np.full(len(customers), -1e-9)  # bounds of log(1 - z)
        for _ in range(30):
            middle = (low + high) / 2
            rest = np.exp(middle)
            part = -np.expm1(d * middle) / d
            slope = (1 - rest) * np.exp((d - 1) * middle) / part
            tables = customers / slope
            more = part * share * (room + d * tables) > tables
            low, high = np.where(more, middle, low), np.where(more, high, middle)
        narrow = slope / (1 + (1 - d) * (1 - rest) / rest - slope)
        return np.clip(tables, 1, customers), np.sqrt(tables / np.maximum(1 + narrow - d * tables / (room + d * tables), 0.1))

    def predict(self, base: np.ndarray, tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's own share, and by restaurant what is left for the base."""
        opened = np.bincount(self.restaurant, tables, self.number)
        below = STRENGTH + self.seated
        left = (STRENGTH + self.discount * opened) / below
        return (self.customers - self.discount * tables) / below[self.restaurant] + left[self.restaurant] * base, left


def class_probabilities(word: np.ndarray, where: np.ndarray, count: np.ndarray, words: int, seed: int) -> np.ndarray:
    """P(word | context, class) for distinct (word, context) pairs, seen ``count`` times when learning.

    ``words`` is the number of distinct words in ``word``, unseen ones included.
    """
    rng = np.random.default_rng(seed)
    known = np.bincount(word, count, words) > 0
    uniform = 1.0 / (np.count_nonzero(known) + 1)
    children = Restaurants(count, where, rng)
    total, base = np.zeros(len(word)), np.full(words, uniform)
    for sweep in range(SWEEPS):
        children.sweep(base[word])
        tables = children.tables
        # Every table of a context sends one customer to the shared parent.
        parent = Restaurants(np.bincount(word, tables, words).astype(np.int64), np.zeros(words, np.int64), rng)
        for _ in range(2):
            parent.sweep(np.full(words, uniform))
        base, _ = parent.predict(np.full(words, uniform), parent.tables)
        if sweep >= SWEEPS - SAMPLES:
            total += children.predict(base[word], tables)[0]
    return total / SAMPLES


def count_tokens(texts: DataFrame) -> int:
    """How many tokens the model learns from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(len((text.as_py() or "").encode().split()) + 1 for batch in batches for text in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["n"])

    return texts.where("learn").select("text").mapInArrow(run, "n long").agg(F.sum("n").alias("n")).first().n or 0


DEALT = ["class", "block", "ids", "tokens", "pairs", "entries", "doc", "times", "words", "context", "learnt"]
SCORED = [*DEALT[:8], "counts", "chance", "distinct_words"]


def deal(classes: int):
    """Cuts blocks of documents into tokens: one row with the documents of a block, and one for each class that has some.

    Tokens are packed word by word, the words of a class together: each word has
    pairs with contexts, and each pair has entries, the documents in which it
    stands. Only the row of the block has entries; a class has the sum of each pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                yield cut(batch.slice(k, BLOCK), block)
                block += 1

    def cut(part: pa.RecordBatch, block: int) -> pa.RecordBatch:
        tokens = [hashes(t.as_py()) for t in part.column(2)]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        word, number = np.unique(np.concatenate(tokens), return_inverse=True)
        before, ends = np.roll(number, 1), np.cumsum(sizes)
        before[ends - sizes] = number[ends - 1]  # the first token follows an end
        group = (word % np.uint64(classes)).astype(np.int64)
        order = np.argsort(group, kind="stable")  # the words of a class stand together
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        entries, times = np.unique((place[number] * len(word) + before) * BLOCK + np.repeat(np.arange(len(tokens)), sizes), return_counts=True)
        pairs, doc = entries // BLOCK, entries % BLOCK
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        learnt = np.add.reduceat(times * part.column(1).to_numpy(zero_copy_only=False)[doc], starts).astype(np.uint32)
        per_pair = np.diff(starts, append=len(entries)).astype(np.uint16)
        pairs = pairs[starts]
        per_word = np.bincount(pairs // len(word)).astype(np.uint32)
        context = (word >> np.uint64(32)).astype(np.uint32)[pairs % len(word)]  # half a hash tells the contexts of one class apart
        word_ends = np.searchsorted(group[order], np.arange(classes + 1))
        pair_ends = np.searchsorted(pairs // len(word), word_ends)
        packed = (x.tobytes() for x in (sizes.astype(np.uint32), per_word, per_pair, doc.astype(np.uint16), times.astype(np.uint32)))
        rows = [(block % classes, block, part.column(0).to_pylist(), *packed, *[None] * 3)]
        for c in np.flatnonzero(np.diff(word_ends)).tolist():
            words, of_class = slice(*word_ends[c:c + 2]), slice(*pair_ends[c:c + 2])
            rows.append((c, block, None, None, per_word[words].tobytes(), *[None] * 3,
                         word[order[words]].tobytes(), context[of_class].tobytes(), learnt[of_class].tobytes()))
        types = [pa.int64(), pa.int64(), pa.list_(part.column(0).type), *[pa.binary()] * 8]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=DEALT)

    return run


class PairCounts:
    """Sums by (word, context) pair over the blocks of a class, and the blocks' own pairs for the way back."""

    def __init__(self) -> None:
        self.blocks, self.held, self.size = SpooledTemporaryFile(HELD_BYTES), [], 0

    @staticmethod
    def keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
        """One 64-bit number for each pair of hashes."""
        return word * np.uint64(0x9E3779B97F4A7C15) + context

    def add(self, block: int, words: bytes, pairs: bytes, context: bytes, learnt: bytes) -> None:
        own, context = np.frombuffer(words, np.uint64), np.frombuffer(context, np.uint32)
        word = np.repeat(own, np.frombuffer(pairs, np.uint32))
        keys = self.keys(word, context)
        pickle.dump((block, own, keys), self.blocks, pickle.HIGHEST_PROTOCOL)
        self.held.append((keys, word, context, np.frombuffer(learnt, np.uint32).astype(np.int64)))
        self.size += len(keys)
        if self.size > max(HELD_PAIRS, 2 * len(self.held[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Key, word, context and count of each pair, by key."""
        keys, word, context, learnt = map(np.concatenate, zip(*self.held))
        keys, first, pair = np.unique(keys, return_index=True, return_inverse=True)
        self.held = [(keys, word[first], context[first], np.bincount(pair, learnt, len(keys)).astype(np.int64))]
        self.size = len(keys)
        return self.held[0]

    def read_blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number, words and pair keys of each block, in the order in which they came."""
        end = self.blocks.tell()
        self.blocks.seek(0)
        while self.blocks.tell() < end:
            yield pickle.load(self.blocks)
        self.blocks.close()


def score_classes(learnt: int, id_type: pa.DataType):
    """Learns each class: a row per block and class with the counts of its words and the log-probabilities of its pairs."""
    types = [pa.int64(), pa.int64(), pa.list_(id_type), *[pa.binary()] * 7, pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                number, block, ids, _, pairs, _, _, _, *own = (c[k] for c in batch.columns)
                if ids.is_valid:  # the documents of a block pass through, to stand before its classes
                    kept = [c.slice(k, 1) for c in batch.columns[1:8]]
                    yield pa.RecordBatch.from_arrays([pa.array([-1]), *kept, *[pa.nulls(1, pa.binary())] * 2, pa.array([0])], names=SCORED)
                    continue
                if held and number.as_py() != now:
                    yield from score(now, held)
                    held = None
                now, held = number.as_py(), held or PairCounts()
                words, context, counts = (x.as_py() for x in own)
                held.add(block.as_py(), words, pairs.as_py(), context, counts)
        if held:
            yield from score(now, held)

    def score(number: int, held: PairCounts) -> Iterator[pa.RecordBatch]:
        keys, word, context, seen = held.total()
        words, word = np.unique(word, return_inverse=True)
        where = np.unique(context, return_inverse=True)[1]
        count = np.bincount(word, seen, len(words)).astype(np.int64)
        in_class = np.bincount(where, seen)
        # P(class | context) is (in_class + share) / (count of the context + 1), smoothed by the share of the class.
        # The lower part is taken off per document, in score_texts.
        share = (in_class.sum() + 1) / (learnt + 1)
        chance = np.log10(class_probabilities(word, where, seen, len(words), number) * (in_class + share)[where]).astype(np.float32)
        out, distinct = [], int(np.count_nonzero(count))
        for block, own, pairs in held.read_blocks():
            out.append((number, block, *[None] * 6, count[np.searchsorted(words, own)].tobytes(), chance[np.searchsorted(keys, pairs)].tobytes(), distinct))
            distinct = 0  # the first row alone has the words of the class
            if len(out) == 100:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=SCORED)

    return run


def add_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores the documents of each block by what its classes returned; a row per document."""
    ids, own, counts, chances, distinct = None, [], [], [], 0

    def documents() -> pa.RecordBatch:
        tokens, per_word, per_pair, doc, times = (np.frombuffer(x.as_py(), t) for x, t in zip(own, (np.uint32, np.uint32, np.uint16, np.uint16, np.uint32)))
        count, chance = np.repeat(np.concatenate(counts), per_word), np.concatenate(chances)
        sums = [np.bincount(doc, times * np.repeat(x, per_pair), len(ids)) for x in (count == 0, np.log10(count + 1), chance.astype(np.float64))]
        words = np.zeros(len(ids), np.int64)
        words[0] = distinct
        return pa.RecordBatch.from_arrays([ids, *map(pa.array, (tokens.astype(np.int64), sums[0].astype(np.int64), *sums[1:], words))],
                                          names=["id", "tokens", "unknown", "log_counts", "score", "distinct_words"])

    for batch in batches:
        for k in range(batch.num_rows):
            _, _, names, *packed, count, chance, words = (c[k] for c in batch.columns)
            if names.is_valid:
                if ids is not None:
                    yield documents()
                ids, own, counts, chances, distinct = names.values, packed, [], [], 0
                continue
            counts.append(np.frombuffer(count.as_py(), np.int64))
            chances.append(np.frombuffer(chance.as_py(), np.float32))
            distinct += words.as_py()
    if ids is not None:
        yield documents()


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """One row per row: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``, ``perplexity``.

    The model learns from the rows where ``learn`` holds and scores all of
    them. ``base_score`` is the score under plain word counts plus one.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    learnt = count_tokens(texts)
    classes = learnt // class_tokens + 1
    id_field = texts.schema["id"]
    kinds = f"class long, block long, ids array<{id_field.dataType.simpleString()}>, "
    dealt = texts.mapInArrow(deal(classes), kinds + ", ".join(f"{c} binary" for c in DEALT[3:]))
    scored = dealt.repartition(classes, "class").sortWithinPartitions("class").mapInArrow(
        score_classes(learnt, to_arrow_type(id_field.dataType)), kinds + ", ".join(f"{c} binary" for c in SCORED[3:-1]) + ", distinct_words long")
    sums = scored.repartition("block").sortWithinPartitions("block", "class").mapInArrow(
        add_classes, f"id {id_field.dataType.simpleString()}, tokens long, unknown long, log_counts double, score double, distinct_words long").checkpoint()
    vocabulary = sums.agg(F.sum("distinct_words").alias("n")).first().n or 0
    below = float(np.log10(learnt + vocabulary + 1))
    score = F.col("score") - F.col("log_counts")  # the contexts of a text are its tokens
    return sums.select(
        F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"), (F.col("tokens") - F.col("unknown")).alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("tokens") * F.lit(below)).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("tokens")).alias("perplexity"))
