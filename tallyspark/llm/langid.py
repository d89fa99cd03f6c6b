"""Language identification word by word with a linear-chain conditional random field.

Each word is labelled with a language from its affixes, its letter n-grams and a lexicon, and from learned
transitions between neighbouring labels, so a text may switch languages. Forward-backward gives every word's label
probabilities; a document gets the language with the highest mean.

The model learns every label, on the Spark driver, from a bounded sample of documents of each. Labelling runs in the tasks,
over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.text import byte_texts

SAMPLE_DOCS = 200    # labelled documents per language the model is fitted on, about
SAMPLE_LINES = 4     # training sequences taken from each of them, spread evenly over the text
LINE = 24            # words in a training sequence
LONG_WORD = 64       # characters after which a word in the sample is cut
STEPS = 50           # of gradient descent, at least
LEAST_SCORE = 0.5    # mean certainty of the words below which a document has no clear language
UNKNOWN = "und"

_BUCKETS = 1 << 17
_SEGMENT = 64        # words of a text that are passed over together
_CHUNK = 1 << 19     # bytes of text labelled at once, fewer with more than _FEW languages
_FEW = 16            # languages up to which products of a segment's steps are cheaper than single steps
_BATCH = 1 << 16     # training sequences times languages in a step of gradient descent
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Words:
    """Features of the words of several texts: rows of the weight table, and whole-word keys for the lexicon."""

    affixes: np.ndarray  # word by affix
    grams: np.ndarray    # one per byte
    starts: np.ndarray   # of each word's grams
    keys: np.ndarray
    sizes: np.ndarray    # words per text


def _bucket(code: np.ndarray, kind: int) -> np.ndarray:
    return ((code + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(47)).astype(np.int64)


def words_of(texts: list[bytes]) -> Words:
    padded = np.frombuffer(b" " + b" ".join(texts).lower() + b"         ", np.uint8)
    space = _SPACE[padded]
    begins, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    bounds = np.cumsum([1] + [len(text) + 1 for text in texts])
    code = padded.astype(np.uint64)
    inside = np.flatnonzero(~space)
    grams = code[inside - 1] << np.uint64(16) | code[inside] << np.uint64(8) | code[inside + 1]
    # The first and last eight bytes of each word, nearest to the edge in the lowest byte.
    front, back = np.zeros((2, len(begins)), np.uint64)
    for i in range(8):
        held = begins + i < ends
        front |= np.where(held, code[np.minimum(begins + i, len(code) - 1)], 0).astype(np.uint64) << np.uint64(8 * i)
        back |= np.where(held, code[np.maximum(ends - 1 - i, 0)], 0).astype(np.uint64) << np.uint64(8 * i)
    two, four = np.uint64(0xFFFF), np.uint64(0xFFFFFFFF)
    affixes = np.stack([_bucket(front & two, 1 << 40), _bucket(front & four, 2 << 40), _bucket(back & two, 3 << 40),
                        _bucket(back & four, 4 << 40)], axis=1) if len(begins) else np.zeros((0, 4), np.int64)
    keys = (front * np.uint64(0xD6E8FEB86659FD93)) ^ back ^ ((ends - begins).astype(np.uint64) << np.uint64(56))
    return Words(affixes, _bucket(grams, 0), np.searchsorted(inside, begins), keys,
                 np.diff(np.searchsorted(begins, bounds)))


def _switch(transitions: np.ndarray) -> np.ndarray:
    """Probabilities of the next label, by label."""
    powers = np.exp(transitions - transitions.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def _messages(potentials: np.ndarray, switch: np.ndarray, ahead: np.ndarray, behind: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at each step of sequences by step by label, given those at their two ends."""
    forward, backward = np.empty_like(potentials), np.empty_like(potentials)
    for t in range(potentials.shape[1]):
        ahead = (ahead @ switch) * potentials[:, t]
        forward[:, t] = ahead = ahead / ahead.sum(axis=1, keepdims=True)
    for t in range(potentials.shape[1] - 1, -1, -1):
        backward[:, t] = behind
        behind = (potentials[:, t] * behind) @ switch.T
        behind = behind / behind.sum(axis=1, keepdims=True)
    return forward, backward


@dataclass
class LanguageModel:
    """A fitted field: ``weights`` of feature buckets, ``lexicon`` weights by the language a word is typical of."""

    languages: list[str]
    weights: np.ndarray
    known: np.ndarray      # sorted keys of the words in the lexicon
    known_as: np.ndarray   # their languages
    lexicon: np.ndarray    # language in the lexicon (the last row: none) by label
    transitions: np.ndarray

    def entries(self, words: Words) -> np.ndarray:
        """Row of ``lexicon`` for each word."""
        if not len(self.known):
            return np.full(len(words.keys), len(self.languages))
        at = np.minimum(np.searchsorted(self.known, words.keys), len(self.known) - 1)
        return np.where(self.known[at] == words.keys, self.known_as[at], len(self.languages))

    def scores(self, words: Words) -> np.ndarray:
        """Evidence for each label from a word alone."""
        if not len(words.keys):
            return np.zeros((0, len(self.languages)))
        return (np.add.reduceat(self.weights[words.grams], words.starts, axis=0)
                + self.weights[words.affixes].sum(axis=1) + self.lexicon[self.entries(words)]).astype(np.float64)

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Label probabilities of every word, by forward-backward over each text.

        Texts are cut into segments. With few languages the product of a segment's steps carries messages over it at
        once, so a text of any length takes few passes, with the same result as word after word. The product's cost
        grows with the cube of the languages; with many, messages go step by step over all texts together.
        """
        labels, scores = len(self.languages), self.scores(words)
        counts = -(-words.sizes // _SEGMENT)
        text_of = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts)
        # Each text's last segment is filled up with words that say nothing; as the probabilities of a switch add up to
        # one, these change nothing before them.
        potentials = np.ones((len(text_of), _SEGMENT, labels))
        word_text = np.repeat(np.arange(len(counts)), words.sizes)
        place = np.arange(len(scores)) - np.repeat(np.cumsum(words.sizes) - words.sizes, words.sizes)
        row = (np.cumsum(counts) - counts)[word_text] + place // _SEGMENT
        potentials[row, place % _SEGMENT] = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
        switch = _switch(self.transitions)
        ahead, behind = np.full((2, len(text_of), labels), 1 / labels)
        if (longest := counts.max(initial=0)) > 1 and labels <= _FEW:
            inner = np.flatnonzero(counts[text_of] > 1)
            product = np.broadcast_to(np.eye(labels), (len(inner), labels, labels))
            for t in range(_SEGMENT):
                product = (product @ switch) * potentials[inner, t, None]
                product = product / product.sum(axis=(1, 2), keepdims=True)
            carry = np.zeros((len(text_of), labels, labels))
            carry[inner] = product
            for k in range(1, longest):
                at = np.flatnonzero(nth == k)
                message = np.einsum("si,sij->sj", ahead[at - 1], carry[at - 1])
                ahead[at] = message / message.sum(axis=1, keepdims=True)
            for k in range(longest - 2, -1, -1):
                at = np.flatnonzero((nth == k) & (counts[text_of] > k + 1))
                message = np.einsum("sij,sj->si", carry[at + 1], behind[at + 1])
                behind[at] = message / message.sum(axis=1, keepdims=True)
        elif longest > 1:
            for k in range(1, longest):
                at = np.flatnonzero(nth == k)
                message = ahead[at - 1]
                for t in range(_SEGMENT):
                    message = (message @ switch) * potentials[at - 1, t]
                    message = message / message.sum(axis=1, keepdims=True)
                ahead[at] = message
            for k in range(longest - 2, -1, -1):
                at = np.flatnonzero((nth == k) & (counts[text_of] > k + 1))
                message = behind[at + 1]
                for t in range(_SEGMENT - 1, -1, -1):
                    message = (potentials[at + 1, t] * message) @ switch.T
                    message = message / message.sum(axis=1, keepdims=True)
                behind[at] = message
        forward, backward = _messages(potentials, switch, ahead, behind)
        joint = (forward * backward)[row, place % _SEGMENT]
        return joint / joint.sum(axis=1, keepdims=True)

    def label(self, texts: list[bytes]) -> tuple[list[str], list[float], list[float]]:
        """Language, its mean probability, and the mean probability of each word's own best language for each text.

        A text without letters has ``und``, 0 and 0.
        """
        names, sure, certain = [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        lettered = [i for i, text in enumerate(texts) if _LETTER.search(text.decode())] if self.languages else []
        at, chunk = 0, _CHUNK * _FEW // max(_FEW, len(self.languages))
        while at < len(lettered):
            size, end = 0, at
            while end < len(lettered) and size < chunk:
                size, end = size + len(texts[lettered[end]]), end + 1
            words = words_of([texts[i] for i in lettered[at:end]])
            found, starts = self.word_probabilities(words), np.cumsum(words.sizes) - words.sizes
            means = np.add.reduceat(found, starts, axis=0) / words.sizes[:, None]
            bests = np.add.reduceat(found.max(axis=1), starts) / words.sizes
            for i, best, mean, own in zip(lettered[at:end], means.argmax(axis=1), means.max(axis=1), bests, strict=True):
                names[i], sure[i], certain[i] = self.languages[best], min(1.0, float(mean)), min(1.0, float(own))
            at = end
        return names, sure, certain


def fit(texts: list[bytes], labels: list[str], steps: int = STEPS, seed: int = 0) -> LanguageModel:
    """Fit the field on labelled texts, of which half the training sequences are spliced from two.

    The splices teach the transitions what a switch of language costs. With many languages a step takes a part of the
    sequences in turn, and there are as many steps as it takes to use all.
    """
    languages = sorted(set(labels))
    n, words, rng = len(languages), words_of(texts), np.random.default_rng(seed)
    number = {language: i for i, language in enumerate(languages)}
    truth = np.repeat([number[label] for label in labels], words.sizes).astype(np.int64)
    # The lexicon: words seen three times or more, at least four fifths of them in one language.
    keys, key_of = np.unique(words.keys, return_inverse=True)
    pairs, seen = np.unique(key_of * n + truth, return_counts=True)
    typical = (seen >= 0.8 * np.bincount(key_of)[pairs // n]) & (np.bincount(key_of)[pairs // n] >= 3) if n else pairs > 0
    model = LanguageModel(languages, np.zeros((_BUCKETS, n), np.float32), keys[pairs[typical] // max(n, 1)],
                          pairs[typical] % max(n, 1), np.zeros((n + 1, n)), np.zeros((n, n)))
    lines = len(truth) // LINE
    if n < 2 or not lines:
        return model
    order = np.arange(lines * LINE).reshape(lines, LINE)
    spliced = order.copy()
    other, cut = rng.permutation(lines), rng.integers(1, LINE, lines)
    tail = np.arange(LINE) >= cut[:, None]
    spliced[tail] = order[other][tail]
    order = np.concatenate([order, spliced])
    parts = -(-len(order) * n // _BATCH)
    if parts > 1:
        order = rng.permutation(order)
    entries, moments = model.entries(words), {}
    # Only the buckets that occur are fitted; the others keep weight zero.
    buckets, at = np.unique(np.concatenate([words.grams, words.affixes.ravel()]), return_inverse=True)
    words = replace(words, grams=at[:len(words.grams)], affixes=at[len(words.grams):].reshape(words.affixes.shape))
    model.weights = np.zeros((len(buckets), n), np.float32)
    ends = np.append(words.starts, len(words.grams))
    for step in range(1, max(steps, parts) + 1):
        if step == 1 or parts > 1:
            lines = order[step % parts::parts]
            used, at = np.unique(lines, return_inverse=True)
            at, target = at.reshape(lines.shape), np.eye(n)[truth[lines]]
            lengths = np.diff(ends)[used]
            word = np.repeat(np.arange(len(used)), lengths)
            gram = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + words.starts[used][word]
            own = Words(words.affixes[used], words.grams[gram], np.cumsum(lengths) - lengths, words.keys[used], words.sizes)
            features = [(own.grams, word), (own.affixes.ravel(), np.repeat(np.arange(len(used)), own.affixes.shape[1]))]
            pairs = np.bincount((truth[lines[:, :-1]] * n + truth[lines[:, 1:]]).ravel(), minlength=n * n).reshape(n, n)
            even = np.full((len(lines), n), 1 / n)
        scores = model.scores(own)[at]
        potentials, switch = np.exp(scores - scores.max(axis=2, keepdims=True)) + 1e-12, _switch(model.transitions)
        forward, backward = _messages(potentials, switch, even, even)
        joint = forward * backward
        missed = np.zeros((len(used), n))
        np.add.at(missed, at, target - joint / joint.sum(axis=2, keepdims=True))
        missed = np.ascontiguousarray(missed.T)
        # Expected switches: forward, switch and what follows, over their sum for each pair of neighbours.
        before, after = forward[:, :-1].reshape(-1, n), (potentials * backward)[:, 1:].reshape(-1, n)
        total = ((before @ switch) * after).sum(axis=1, keepdims=True)
        surplus = pairs - switch * ((before / total).T @ after)
        ascent = {"transitions": surplus - switch * surplus.sum(axis=1, keepdims=True), "weights": np.stack([sum(
            np.bincount(bucket, missed[k][word], len(buckets)) for bucket, word in features) for k in range(n)], axis=1,
            dtype=np.float32, casting="same_kind"),
            "lexicon": np.stack([np.bincount(entries[used], missed[k], n + 1) for k in range(n)], axis=1)}
        for name, slope in ascent.items():  # Adam, with a pull towards zero
            value = getattr(model, name)
            slope = slope / len(lines) - 1e-5 * value
            mean, square = moments.get(name, (0.0, 0.0))
            moments[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
            change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            setattr(model, name, (value + change).astype(value.dtype))
    weights = np.zeros((_BUCKETS, n), np.float32)
    weights[buckets] = model.weights
    return replace(model, weights=weights)


def spread_lines(text: Column, lines: int) -> Column:
    """``lines`` runs of ``LINE`` words, from the first to the last words of ``text`` at even distances."""
    words = F.split(F.regexp_replace(text, rf"([^\x20\x09-\x0D]{{{LONG_WORD}}})", "$1 "), r"[\x20\x09-\x0D]+")
    spare = F.size(words) - lines * LINE
    parts = F.transform(F.sequence(F.lit(0), F.lit(lines - 1)), lambda i: F.slice(
        words, (1 + i * LINE + F.floor(spare * i / max(1, lines - 1))).cast("int"), LINE))
    return F.array_join(F.when(spare <= 0, words).otherwise(F.flatten(parts)), " ")


def train(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS, lines: int = SAMPLE_LINES) -> LanguageModel:
    """Fit on about ``docs_per_language`` documents of each language, chosen by hash, ``lines`` training sequences of each.

    The sequences are spread evenly from a text's first to its last word; a short text is taken whole.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows with a NULL among them teach nothing.
    """
    labelled = labelled.select("doc_id", "text", F.col("lang").cast("string")).dropna()
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], docs_per_language / row["count"])])
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53)) < F.try_element_at(share, "lang")
    rows = labelled.where(chosen).select("doc_id", "lang", spread_lines(F.col("text"), lines).alias("text")).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["text"]))
    return fit([row["text"].encode() for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: LanguageModel, names: tuple[str, ...] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with ``lang_pred``, a learned language or ``und``, and ``score``, its mean probability over the words,
    or under other ``names``. A third name adds how certain the words' own languages are, whichever they be.

    NULL texts and texts without a letter are ``und`` with score 0. Only the text is looked at. Columns of ``docs``
    with these names are replaced.
    """
    own = [c for c in docs.columns if c not in names]
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # half a MB a language

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, *scores = shipped.value.label(byte_texts(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(found, pa.string()), *(
                pa.array(score, pa.float64()) for score in scores[:len(names) - 1])], [*own, *names])

    schema = docs.select(*own).schema.add(names[0], "string")
    for name in names[1:]:
        schema = schema.add(name, "double")
    return docs.select(*own).mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = LEAST_SCORE) -> DataFrame:
    """The documents whose words have a known language with a mean probability of ``least`` or more, with their own columns.

    Each word counts by its own best language, so text in several languages stays. NULL texts and texts without letters go.
    """
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name
    added = language, _, certain = f"{free}language", f"{free}score", f"{free}certain"
    found = identify(docs, model, added)
    return found.where((F.col(language) != UNKNOWN) & (F.col(certain) >= least)).drop(*added)
