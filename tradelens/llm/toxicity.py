"""Toxicity scores of texts whose words may be disguised.

Disguise is taken as noise on a channel: letters were replaced by look-alikes (``1d10t``),
repeated (``idiooot``) or set apart (``i.d.i.o.t``).  A Viterbi search over all letters that each
character may stand for finds the likeliest word under a character model of the corpus.
Restored words and their beginnings are then weighed by how often they occur in texts that
are labelled toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import fresh, stored

# Letters that a character may stand for, besides itself if it is one.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
# Letters of the character model, of which all others are left out, and the mark of a word's ends.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâäçèéêëíîïñóôöùúûü"
END = " "

# Costs, as negative log probabilities: of a letter written by a look-alike, and of one repeated.
LOOK_ALIKE_COST = 0.5
REPEAT_COST = 1.0
# Share of the words with a letter's beginning that are the letter alone, if it is a word.
LEAST_ALONE = 0.01

# Words whose weight a task remembers.
REMEMBERED = 300_000

# At most so many labelled texts teach the weights, and a feature has to be in so many of them.
TRAINING_DOCS = 20_000
LEAST_DOCS = 3
# Share of the texts with a feature that have to be toxic; vaguer features say more about the topic.
LEAST_RATE = 0.8
# A telling feature has to explain more toxic texts than this that no stronger one explains.  These three
# limits and the lengths below gave the most hits in cross-validation on labelled texts.
LEAST_EXPLAINED = 1.5
# Lengths of the beginnings of a word that are features beside the word.
BEGINNINGS = range(4, 9)

_OTHER = "".join(map(re.escape, LOOK_ALIKES))
_LETTER = r"[^\W\d_]"
# A word that look-alikes stand in, or in which a letter comes three times in a row.
DISGUISED = re.compile(rf"{_LETTER}.*[{_OTHER}]|[{_OTHER}].*{_LETTER}|({_LETTER})\1\1")
# Single characters set apart by one space or mark each.
SET_APART = re.compile(rf"(?<!\w)(?:[\w@$!|+][ .\-_*]){{2,}}[\w@$!|+](?!\w)")
# More of one character than this tells nothing.
LONG_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
TRIM = ".,;:!?\"'()[]{}<>|*#%&$-_=/\\…«»¡¿"


class CharacterModel:
    """Log probabilities of a letter after the two before it, from counts of three letters."""

    def __init__(self, counts: dict[str, int]):
        self.triples = counts
        self.pairs: Counter[str] = Counter()
        self.ones: Counter[str] = Counter()
        for gram, n in counts.items():
            self.pairs[gram[:2]] += n
            self.ones[gram[2]] += n
        self.total = sum(counts.values()) or 1
        self.costs: dict[str, float] = {}

    def cost(self, before: str, letter: str) -> float:
        """Counts are smoothed towards the letter's own share."""
        triple = before + letter
        if triple not in self.costs:
            share = (self.ones[letter] + 0.1) / (self.total + 5)
            self.costs[triple] = -math.log((self.triples.get(triple, 0) + share) / (self.pairs[before] + 1))
        return self.costs[triple]

    def alone(self, letter: str) -> bool:
        """Whether the letter is a word of its own, as many words with this beginning are."""
        return self.triples.get(END + letter + END, 0) > LEAST_ALONE * self.pairs[END + letter]

    def restored(self, word: str, several: bool = False) -> str:
        """The likeliest word behind a disguised one, or words with blanks between if there may be several."""
        # The best way to each state, the last two letters so far; letters are chained to those before.
        ways, known = {END + END: (0.0, None)}, self.costs
        for seen in LONG_RUN.sub(r"\1\1\1", word):
            options = [(c, LOOK_ALIKE_COST) for c in LOOK_ALIKES.get(seen, "")]
            options += [(seen, 0.0)] if seen in ALPHABET else []
            if not options:
                continue
            new: dict[str, tuple[float, tuple | None]] = {}
            for state, (cost, text) in ways.items():
                for letter, noise in options:
                    at, total = state[1] + letter, cost + noise + (known.get(state + letter) or self.cost(state, letter))
                    if at not in new or total < new[at][0]:
                        new[at] = (total, (text, letter))
                    if letter == state[1]:
                        total = cost + noise + REPEAT_COST
                        if state not in new or total < new[state][0]:
                            new[state] = (total, text)
            if several:
                total, text = min(((cost + self.cost(state, END), text) for state, (cost, text) in new.items()),
                                  key=lambda way: way[0])
                new[END + END] = (total, (text, END))
            ways = new
        text = min(ways.items(), key=lambda way: way[1][0] + (
            0.0 if several and way[0] == END + END else self.cost(way[0], END)))[1][1]
        letters = []
        while text:
            text, letter = text
            letters.append(letter)
        return "".join(reversed(letters)).strip()


def features(word: str, model: CharacterModel) -> tuple[str, ...]:
    """A word's features: its restored form and the beginnings of that."""
    bare = word.strip(TRIM)
    if DISGUISED.search(word):
        bare = model.restored(word.rstrip(".,;:?\"'"))
    return (bare, *[f"{bare[:n]}*" for n in BEGINNINGS if len(bare) > n]) if len(bare) > 2 else ()


def words_of(text: str | None, model: CharacterModel) -> set[str]:
    """Distinct words of a text in lower case, and those whose letters are set apart.

    Letters set apart may be one word or, as in ``a f.o.o.l``, several.
    """
    low = (text or "").lower()
    words = set(low.split())
    for run in SET_APART.finditer(low):
        joined = re.sub(r"[ .\-_]", "", run[0])
        words.add(joined)
        if re.search(_LETTER, joined):
            words.update(model.restored(joined, several=True).split())
            # The likeliest split may still join a word like "a" to its neighbour.
            first, last = (int(model.alone(c)) for c in (joined[0], joined[-1]))
            words |= {joined[first:], joined[:len(joined) - last], joined[first:len(joined) - last]}
    return words


def features_of(text: str | None, model: CharacterModel) -> set[str]:
    return {f for word in words_of(text, model) for f in features(word, model)}


def triples_of(words: dict[str, int]) -> pd.DataFrame:
    """How often each three letters follow each other in counted words: gram, n.

    Two ends are put before a word and one behind it.  Words with other characters are left out.
    """
    symbols = END + ALPHABET
    # Each symbol's place by code point; all others share the last place.
    places = np.full(max(map(ord, symbols)) + 2, len(symbols), dtype=np.int64)
    places[list(map(ord, symbols))] = np.arange(len(symbols))
    own = [f"{END}{END}{word.strip(TRIM)}{END}" for word in words]
    if not own:
        return pd.DataFrame({"gram": [], "n": []}).astype({"gram": str, "n": "int64"})
    points = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = places[np.minimum(points, len(places) - 1)]
    lengths = np.fromiter(map(len, own), dtype=np.int64, count=len(own))
    starts = np.cumsum(lengths) - lengths
    known = np.maximum.reduceat(letters, starts) < len(symbols)
    times = np.repeat(np.fromiter(words.values(), dtype=np.int64, count=len(own)) * known, lengths)
    times[np.r_[starts + lengths - 1, starts + lengths - 2]] = 0  # these would reach into the next word
    base = len(symbols) + 1
    totals = np.bincount((letters[:-2] * base + letters[1:-1]) * base + letters[2:], weights=times[:-2])
    found = np.flatnonzero(totals)
    return pd.DataFrame({
        "gram": [symbols[g // base ** 2] + symbols[g // base % base] + symbols[g % base] for g in found.tolist()],
        "n": totals[found].astype(np.int64)})


def character_counts(docs: DataFrame) -> DataFrame:
    """How often each three letters follow each other in words of all texts: gram, n."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch["text"]:
                words.update((text or "").lower().split())
            yield triples_of(words)

    return docs.select("text").mapInPandas(count, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def _counted(labelled: DataFrame, model: CharacterModel) -> DataFrame:
    """For each feature, the number of texts that have it (n) and of the toxic ones among them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic: Counter[str] = Counter()
            seen: Counter[str] = Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                own = features_of(text, model)
                seen.update(own)
                if label:
                    toxic.update(own)
            yield pd.DataFrame({"feature": seen.keys(), "toxic": [toxic[f] for f in seen],
                                "n": seen.values()})

    return (labelled.select("text", "toxic").mapInPandas(count, "feature string, toxic long, n long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))


def covering(texts: list[list[str]], strength: dict[str, float], least: float) -> set[str]:
    """Features that explain the texts, each picked for those that no earlier one is in.

    A feature counts its strength for every such text, and has to come to more than least.  So words that
    only occur beside an insult, as in copies of one text, aren't taken for one.
    """
    holders: dict[str, set[int]] = {}
    for i, own in enumerate(texts):
        for f in own:
            holders.setdefault(f, set()).add(i)
    picked = set()
    while holders:
        best = max(holders, key=lambda f: (strength[f] * len(holders[f]), f))
        if strength[best] * len(holders[best]) <= least:
            break
        done = holders.pop(best)
        picked.add(best)
        holders = {f: left for f, own in holders.items() if (left := own - done)}
    return picked


def learned_weights(labelled: DataFrame, model: CharacterModel) -> dict[str, float]:
    """For telling features, the chance that a text with it is toxic.

    A feature tells something if most texts with it are toxic and it explains some that no stronger
    one explains.  labelled has to be small enough for the Spark driver.
    """
    telling = {r["feature"]: r["toxic"] / (r["n"] + 0.5) for r in _counted(labelled, model).where(
        (F.col("toxic") >= LEAST_DOCS) & (F.col("toxic") >= LEAST_RATE * F.col("n"))).collect()}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [[f for f in features_of(text, model) if f in telling] for text in batch["text"]]
            yield pd.DataFrame({"own": own})

    texts = labelled.where("toxic = 1").select("text").mapInPandas(find, "own array<string>")
    return {f: telling[f] for f in covering([r["own"] for r in texts.collect()], telling, LEAST_EXPLAINED)}


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """docs (id, text) with score, the chance that a text is toxic, from 0 to 1.

    labels has the id and toxic (0 or 1) of the documents to learn from; only their texts are
    looked at.  At most about TRAINING_DOCS of them are used, chosen by a hash of their id.  The
    character model counts over all texts.  A null or empty text, like any text without a
    telling word, has a small score; so has every text if nothing is labelled toxic.  If docs already
    has a column ``score``, the new one, always last, gets underscores behind its name.
    """
    spark = docs.sparkSession
    # There are at most as many rows as triples of letters.
    model = CharacterModel({r["gram"]: r["n"] for r in character_counts(docs).collect()})
    taught = labels.where("toxic IS NOT NULL").select(F.col(id_column).alias("id"), "toxic").distinct()
    share = int(1_000_000 * min(1.0, TRAINING_DOCS / max(1, taught.count())))
    chosen = taught.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share)
    weights = learned_weights(stored(docs.select(F.col(id_column).alias("id"), "text").join(chosen, "id")
                                     .select("text", "toxic").distinct(), "toxicity-lessons"), model)
    shared = spark.sparkContext.broadcast((model, weights))

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own_model, own_weights = shared.value
        known: dict[str, float] = {}
        for batch in texts:
            scores = []
            for text in batch:
                # The most telling word decides: more words of a topic don't add up to an insult.
                most = 0.01
                for word in words_of(text, own_model):
                    if word not in known:
                        known[word] = max((own_weights.get(f, 0.0) for f in features(word, own_model)),
                                          default=0.0)
                    if known[word] > most:
                        most = known[word]
                scores.append(most)
            if len(known) > REMEMBERED:
                known.clear()
            yield pd.Series(scores, dtype="float64")

    score.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.withColumn(fresh(docs, "score"), F.pandas_udf(score, "double")(F.col("text")))
