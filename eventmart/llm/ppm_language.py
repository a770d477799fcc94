"""Language identification by prediction by partial matching.

For every language, byte contexts of zero to three preceding bytes form a tree
of counts. A text's code length under a language adds up, byte by byte, what
its symbol costs in the longest known context: a symbol seen there costs its
share; any other first costs an escape and is then coded in the next shorter
context, without the symbols already ruled out. The counts are frozen after
training, so every cost can be worked out beforehand: all trees are laid into
one table of context, symbol and language, and scoring a text is one lookup for
each byte. The language with the shortest code wins.

Symbols are the bytes of the lower-cased text; each run of ASCII characters
other than letters counts as one separator, so digits, markup and punctuation
between words don't weigh.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
SYMBOLS = 27 + 128  # separator, a to z, bytes from 0x80
UNKNOWN = "und"
CHUNK = 1 << 20
# Most that all costs together may take, as each Python worker holds them.
TABLE_BYTES = 64 << 20

_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[128:] = np.arange(27, SYMBOLS)


def symbols(text: str) -> np.ndarray:
    """Symbols of a text, led by one separator for each byte of context."""
    own = _SYMBOL[np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)]
    own = own[(own != 0) | (np.concatenate(([1], own[:-1])) != 0)] if len(own) else own
    return np.concatenate((np.zeros(ORDER, np.uint8), own))


def _grams(own: np.ndarray) -> np.ndarray:
    """Each symbol with its context, as one number."""
    gram = own[:len(own) - ORDER].astype(np.int64)
    for k in range(1, ORDER + 1):
        gram = gram * SYMBOLS + own[k:len(own) - ORDER + k]
    return gram


@dataclass
class ContextTrees:
    """``node`` gives each three-byte context its deepest kept context; ``bits`` the cost by context, symbol, language."""

    languages: list[str]
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: str) -> tuple[np.ndarray, int]:
        """Bits that the text takes under each language, and its number of symbols."""
        own = symbols(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(own) - ORDER, CHUNK):
            gram = _grams(own[start:start + CHUNK + ORDER])
            context, symbol = np.divmod(gram, SYMBOLS)
            total += self.bits[self.node[context] * SYMBOLS + symbol].sum(axis=0, dtype=np.float64)
        return total, len(own) - ORDER


def count_grams(labelled: DataFrame) -> DataFrame:
    """Counts of (lang, gram) over rows of (text, lang)."""
    def count(batches):
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                found.setdefault(lang.as_py(), []).append(_grams(symbols(text.as_py())))
            for lang, grams in found.items():
                gram, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": n})

    return (labelled.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def _level(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Symbol probabilities in contexts with ``counts``; ``shorter`` has those of their shorter contexts."""
    seen = counts > 0
    n, kinds = counts.sum(axis=-1, keepdims=True), seen.sum(axis=-1, keepdims=True)
    rest = np.maximum(np.where(seen, 0, shorter).sum(axis=-1, keepdims=True), 1e-12)
    escape = kinds / np.maximum(n + kinds, 1)
    full = seen.all(axis=-1, keepdims=True)
    own = np.where(seen, counts / np.maximum(np.where(full, n, n + kinds), 1), escape * shorter / rest)
    return np.where(n > 0, own, shorter)


def build_trees(languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
                max_contexts: int) -> ContextTrees:
    """Turn gram counts into costs; of the longest contexts, the ``max_contexts`` most frequent are kept."""
    kinds = len(languages)
    shorter = np.full((kinds, 1, SYMBOLS), 1 / SYMBOLS)
    places, tables = np.zeros(SYMBOLS ** ORDER, np.int32), []
    offset, above = 0, np.zeros(1, np.int64)
    for order in range(ORDER + 1):
        context, symbol = np.divmod(gram % SYMBOLS ** (order + 1), SYMBOLS)
        found, which = np.unique(context, return_inverse=True)
        weight = np.bincount(which, weights=n)
        kept = np.sort(np.argsort(-weight, kind="stable")[:max_contexts])
        place = np.full(len(found), -1)
        place[kept] = np.arange(len(kept))
        use = place[which] >= 0
        counts = np.zeros((kinds, len(kept), SYMBOLS))
        np.add.at(counts, (lang[use], place[which][use], symbol[use]), n[use])
        found = found[kept]
        if order:
            parent = np.searchsorted(above, found % SYMBOLS ** (order - 1))
            parent = np.minimum(parent, len(above) - 1)
            shorter = shorter[:, parent]
        shorter = _level(counts, shorter)
        tables.append(-np.log2(np.maximum(shorter, 1e-12)).astype(np.float32))
        # Contexts that end in a found one now lead to it; longer ones follow and take over.
        spread = places.reshape(-1, SYMBOLS ** order)
        spread[:, found] = offset + np.arange(len(found))
        offset, above = offset + len(found), found
    bits = np.ascontiguousarray(np.concatenate(tables, axis=1).transpose(1, 2, 0)).reshape(-1, kinds)
    return ContextTrees(languages, places, bits)


def train(labelled: DataFrame, max_documents: int = 600, max_contexts: int = 6000) -> ContextTrees:
    """Learn context trees from rows of (doc_id, text, lang).

    About ``max_documents`` whole texts of each language are read, picked by a
    hash of the id, so training costs the same however large the corpus is.
    Rows without text or language don't count. What reaches the driver is
    gram counts of that sample. With more than eight languages or so, fewer
    contexts are kept, so that the costs of all stay within ``TABLE_BYTES``.
    """
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return ContextTrees([], np.zeros(SYMBOLS ** ORDER, np.int32), np.zeros((SYMBOLS, 0), np.float32))
    languages = sorted(sizes)
    share = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(min(1.0, max_documents / sizes[lang])))])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id"), 11) / F.lit(float(1 << 53))
    grams = count_grams(usable.filter(draw < share[F.col("lang")])).toPandas()
    number = {lang: k for k, lang in enumerate(languages)}
    # The two longest kinds of contexts make up nearly all of the table.
    max_contexts = max(1, min(max_contexts, TABLE_BYTES // (2 * SYMBOLS * len(languages) * np.dtype(np.float32).itemsize)))
    return build_trees(languages, grams["lang"].map(number).to_numpy(np.int64), grams["gram"].to_numpy(np.int64),
                       grams["n"].to_numpy(np.float64), max_contexts)


def _predict(model: ContextTrees, text: str | None) -> tuple[str, float, float]:
    """Language, its probability among the learned ones, and bits for each symbol."""
    if not model.languages or text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, np.inf
    bits, n = model.code_lengths(text)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()), float(bits[best] / n)


def identify(docs: DataFrame, trees: ContextTrees, keep: list[str]) -> DataFrame:
    """Language of every row of ``docs``: its columns ``keep``, then lang_pred and score.

    ``score`` is the probability of the predicted language among all learned
    ones. Null texts and texts without a letter are ``und`` with score 0, as is
    everything if nothing was learned. Of equal code lengths, the first
    language by name wins. Texts are read whole, long ones in pieces. No rows
    give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches):
        for batch in batches:
            found = [_predict(shared.value, t.as_py()) for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=[*keep, "lang_pred", "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    return docs.select(*keep, "text").mapInArrow(run, ", ".join([*fields, "lang_pred string", "score double"]))


def in_known_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Rows of ``docs``, with all columns, whose text is in one of the learned languages.

    The others are those that ``identify`` calls ``und``, and texts whose code
    under the best language is longer than one without any statistics.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    place = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            known = [_predict(shared.value, t.as_py())[2] <= np.log2(SYMBOLS) for t in batch.column(place)]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
