"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A first transducer maps each word to a symbol: insult, threat verb,
announcement, target, negation, reported speech, or any other word.  Small
automata over these symbols find threats, insults, targets, negations and
reported speech.  They are composed once into a single deterministic automaton
whose final states carry the weight of the clause that was read, so that a
denied or a quoted insult is not the same as an insult thrown at someone.  A text
is read once, word by word.  Insult stems and clause weights are learned from
labelled documents; the closed word classes are listed here.

Defined results for odd rows: a null or empty text matches no clause and gets
the score of a text without matches; unlabelled or null-labelled rows are
never learned from; without labels of both kinds nothing counts as an insult.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that the grammar is learned from, taken in the order of a hash of their id.
TRAINING_ROWS = 8000
#: A stem must occur in so many toxic documents, after so many different words (copies of one text repeat the
#: word before), and be so much likelier in toxic documents (natural logarithm).
LEAST_DOCUMENTS, LEAST_CONTEXTS, LEAST_LOG_RATIO = 6, 5, 4.0
STEM_LENGTHS = (4, 5, 6)
#: Words whose symbol a worker remembers before it starts over.
REMEMBERED_WORDS = 100_000
TOKENS = re.compile(r"\w+|[.!?;:\n]")

# Closed word classes in English, French, German and Spanish, by the symbol that they are read as.
WORD_CLASSES = {
    "t": "you your yours they them their those these tu toi vous ton ta votre ils du dich dir ihr euch sie ustedes usted "
         "vosotros ellos",
    "n": "not never no isn aren wasn without nicht kein keine nie ne pas jamais nunca ni sin",
    "r": "said says say wrote called calls claimed reported quote quoted dit disait écrit sagte schrieb nannte dijo "
         "escribió llamó",
    "a": "will shall gonna going werde werden wird vais va voy vamos",
    "k": "kill hurt destroy beat burn shoot stab murder tuer frapper détruire töten schlagen vernichten matar golpear "
         "destruir",
}
#: The symbols: those of the word classes, an insult, and any other word.
SYMBOLS = "tnrakiw"
#: Component automata, each given by the symbols that it waits for in turn and those that may stand between two of them.
COMPONENTS = {
    "threat": ("akt", ("wt", "wi")),
    "reported": ("r", ()),
    "negated": ("ni", ("wt",)),
    "targeted": ("t", ()),
    "insult": ("i", ()),
}
#: Most symbols between two that a component waits for.
LONGEST_GAP = 3
#: Kinds of clauses and the components that must have accepted; the first that fits is the clause's kind.
CLAUSE_KINDS = {
    "threat": {"threat"},
    "reported": {"reported", "insult"},
    "negated": {"negated"},
    "targeted": {"targeted", "insult"},
    "insult": {"insult"},
}

#: Weights of the clause kinds, in their order, and of a text without any, before anything is learned; kinds that
#: the labelled texts lack keep them.
PRIOR_WEIGHTS = [4.0, 1.0, 1.0, 5.0, 4.0, -3.0]


class State(dict):
    """A state of the composed automaton: the next state by symbol, and the kind of a clause that ends here, if any."""

    kind: int | None = None


def _step(component: str, at: tuple[int, int], symbol: str) -> tuple[int, int]:
    """The next state of one component; a state is how many awaited symbols were read, and how many others since."""
    awaited, between = COMPONENTS[component]
    read, gap = at
    if read == len(awaited):  # accepted, whatever follows
        return at
    if symbol == awaited[read]:
        return read + 1, 0
    if read and symbol in between[read - 1] and gap < LONGEST_GAP:
        return read, gap + 1
    return int(symbol == awaited[0]), 0


def compose() -> State:
    """The start state of the product of all components, with the states that can be reached from it."""
    start = ((0, 0),) * len(COMPONENTS)
    states, waiting = {start: State()}, [start]
    while waiting:
        at = waiting.pop()
        accepted = {name for name, (read, _) in zip(COMPONENTS, at) if read == len(COMPONENTS[name][0])}
        states[at].kind = next((i for i, needed in enumerate(CLAUSE_KINDS.values()) if needed <= accepted), None)
        for symbol in SYMBOLS:
            target = tuple(_step(name, part, symbol) for name, part in zip(COMPONENTS, at))
            if target not in states:
                states[target] = State()
                waiting.append(target)
            states[at][symbol] = states[target]
    return states[start]


START = compose()


@dataclass
class Grammar:
    """Insult stems (a word's start, or a whole word ending in ``$``) and the weight of each kind of clause."""

    stems: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array(PRIOR_WEIGHTS))

    def symbols(self) -> "_Symbols":
        return _Symbols(self.stems)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1])))


class _Symbols(dict):
    """The word transducer: each word's symbol, worked out once."""

    def __init__(self, stems: frozenset[str]) -> None:
        super().__init__({c: "." for c in ".!?;:\n"})
        self.stems = stems
        self.classes = {word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()}

    def __missing__(self, word: str) -> str:
        if len(self) > REMEMBERED_WORDS:
            self.__init__(self.stems)
        insult = f"{word}$" in self.stems or any(word[:k] in self.stems for k in STEM_LENGTHS)
        symbol = self[word] = "i" if insult else self.classes.get(word, "w")
        return symbol


def clause_counts(text: str | None, symbols: _Symbols) -> list[float]:
    """How many clauses of a text are of each kind, as log(1 + n)."""
    counts = [0] * len(CLAUSE_KINDS)
    read = "".join(map(symbols.__getitem__, TOKENS.findall((text or "").lower())))
    if "i" in read or "k" in read:  # no other clause has a kind
        for clause in read.split("."):
            state = START
            for symbol in clause:
                state = state[symbol]
            if state.kind is not None:
                counts[state.kind] += 1
    return np.log1p(counts).tolist()


def _forms(word: str) -> list[str]:
    return [f"{word}$", *(word[:k] for k in STEM_LENGTHS if len(word) >= k)]


def insult_stems(texts: list[str | None], toxic: np.ndarray) -> frozenset[str]:
    """Word forms that toxic texts have far more often than others."""
    found: dict[str, int] = defaultdict(int)
    before: dict[str, set[str]] = defaultdict(set)
    clean: dict[str, int] = defaultdict(int)
    for text in (t for t, y in zip(texts, toxic) if y):
        words = re.findall(r"\w+", (text or "").lower())
        forms = set()
        for previous, word in zip(["", *words], words):
            for form in _forms(word):
                forms.add(form)
                before[form].add(previous)
        for form in forms:
            found[form] += 1
    likely = {form for form, n in found.items() if n >= LEAST_DOCUMENTS and len(before[form]) >= LEAST_CONTEXTS}
    for text in (t for t, y in zip(texts, toxic) if not y):
        for form in {form for word in set(re.findall(r"\w+", (text or "").lower())) for form in _forms(word)} & likely:
            clean[form] += 1
    n_toxic, n_clean = toxic.sum() + 1, (~toxic).sum() + 1
    return frozenset(form for form in likely
                     if np.log((found[form] + 0.5) / n_toxic) - np.log((clean[form] + 0.5) / n_clean) >= LEAST_LOG_RATIO)


def fit_grammar(texts: list[str | None], toxic: np.ndarray) -> Grammar:
    """Learn the insult stems, then the weights of the clause kinds by penalised logistic regression."""
    if not (toxic.any() and (~toxic).any()):
        return Grammar()
    stems = insult_stems(texts, toxic)
    symbols = Grammar(stems).symbols()
    x = np.array([clause_counts(text, symbols) + [1.0] for text in texts])
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * (weights - prior)
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return Grammar(stems, weights)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: the CRC-32 of its id, as text, divides by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn a grammar from at most ``TRAINING_ROWS`` labelled documents that are not held out."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(TRAINING_ROWS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "label").toPandas()
    return fit_grammar(rows["text"].tolist(), rows["label"].to_numpy() == 1)


def scored(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """The doc_id and score of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = grammar.symbols()
        for batch in batches:
            features = np.array([clause_counts(t.as_py(), symbols) for t in batch.column(1)]).reshape(len(batch), -1)
            scores = grammar.score(features) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    return scored(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below 0.5."""
    grammar = train(docs, labels)
    text_at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = grammar.symbols()
        for batch in batches:
            if len(batch):
                features = np.array([clause_counts(t.as_py(), symbols) for t in batch.column(text_at)])
                yield batch.filter(pa.array(grammar.score(features) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
