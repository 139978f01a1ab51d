"""Groups spelling variants: rare words that differ from a far more frequent one by one letter.

A word's letters are a multiset, so one wrong letter changes at most two of its elements and one
missing or added letter changes one.  The alphabet is cut into parts.  Two near words then agree
in all parts but one or two, and those differ in size in a known way.  Every word gets a signature
for each choice of parts to leave out; near words share exactly one of them, found by an equi-join,
and an edit distance confirms each candidate.
"""

from __future__ import annotations

from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import lower_ascii, stored

# Latin letters, among them those with accents.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"

MIN_LETTERS = 6
MIN_COUNT = 5
# How many times as frequent as its variant a form is.
FORM_RATIO = 5
# More parts make rarer signatures, but more of them.
PARTS = 3


def letter_runs(text: Column) -> Column:
    """All unbroken runs of Latin letters in text, A-Z in lower case; none for null."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(LETTER_RUN), F.lit(0))


def even_parts(counts: dict[str, int], parts: int) -> list[str]:
    """The letters dealt into parts of about equal total count."""
    dealt, load = [""] * parts, [0] * parts
    for letter, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
        least = load.index(min(load))
        dealt[least] += letter
        load[least] += n
    return dealt


def letters_by_part(word: Column, parts: list[str]) -> Column:
    """The sorted letters of word that are in each part, as an array; parts hold every letter once."""
    letters = F.array_join(F.sort_array(F.split(word, "")), "")
    return F.array(*[F.translate(letters, "".join(parts[:i] + parts[i + 1:]), "") for i in range(len(parts))])


def signatures(by_part: Column, parts: int) -> tuple[Column, Column]:
    """Two arrays of hashes.  Of two near words, one's first array meets the other's second one.

    A word keeps its letters in the parts that aren't left out, and the sizes of those that are.  The
    second array has the sizes that a near word has.  Hashes with two parts left out are odd, the others even.
    """
    # Array functions keep the compiled code small; written out, all these hashes are too much for it.
    size = lambda part: F.char_length(F.get(by_part, part))
    one = F.sequence(F.lit(0), F.lit(parts - 1))
    two = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in combinations(range(parts), 2)])
    rest_of_one = lambda a: F.filter(by_part, lambda _, i: i != a)
    rest_of_two = lambda p: F.filter(by_part, lambda _, i: (i != p["a"]) & (i != p["b"]))
    # A letter of part a replaced by another of that part, or left out.
    within = lambda more: F.transform(one, lambda a: F.shiftleft(F.xxhash64(a, rest_of_one(a), size(a) + more), 1))
    # A letter of part a in place of one of part b, or the other way round.
    across = lambda more: F.transform(two, lambda p: F.shiftleft(F.xxhash64(
        p, rest_of_two(p), size(p["a"]) + more, size(p["b"]) - more), 1).bitwiseOR(F.lit(1)))
    return F.concat(within(0), across(0)), F.concat(within(0), within(-1), across(1))


def near_words(words: DataFrame, shared: int = MIN_LETTERS // 2, parts: int = PARTS) -> DataFrame:
    """Pairs of words, as columns word, n, near and near_n, that one letter tells apart, in both directions.

    words has a row per word and its count n.  Exactly one letter is added, missing or replaced.  No word has fewer
    than twice ``shared`` letters, so near words have that many letters in common at their beginning or their
    end; signatures are compared among such words only.
    """
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    # One row per letter of the alphabet.
    dealt = even_parts({r["letter"]: r["count"] for r in counts.collect()}, parts)
    cut = words.withColumn("by_part", letters_by_part(F.col("word"), dealt))
    begin, end = (lambda w: F.left(w, F.lit(shared))), (lambda w: F.right(w, F.lit(shared)))
    sides = F.array(F.struct(F.lit(True).alias("front"), begin("word").alias("ending")),
                    F.struct(F.lit(False).alias("front"), end("word").alias("ending")))
    first, second = (x.alias("key") for x in signatures(F.col("by_part"), parts))
    keyed = lambda hashes, *columns: (cut.select("word", "n", F.explode(hashes).alias("key"))
                                      .select("word", "n", "key", F.inline(sides)).select(*columns, "key", "front", "ending"))
    left = keyed(first, "word", "n")
    right = keyed(second, F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Words that differ within one part meet in both orders if they are equally long, and words that have
    # both ends in common meet at both.
    once = ((F.col("key") % 2 != 0) | (F.char_length("word") != F.char_length("near")) | (F.col("word") < F.col("near"))) \
        & (F.col("front") | (begin("word") != begin("near")))
    # Every word has many signatures, so they outgrow a broadcast long before the words' file looks large.
    pairs = left.join(right.hint("merge"), ["key", "front", "ending"]).where(once & (F.levenshtein("word", "near", 1) == 1))
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"),
                            F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def with_roots(forms: DataFrame, steps: int) -> DataFrame:
    """Adds to each word the last of the forms that follow from it, at most steps away.

    forms has a row for each word that has a form.  Every round doubles the steps that are taken.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        reached = stored(reached, "spelling-roots")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reached = reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return forms.join(reached.hint("merge"), "word")


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Every frequent word with the form that it is a variant of, if any.

    words has a row per occurrence, in its first column.  Words of fewer letters or occurrences are left out,
    and so are nulls.  A word's form is its most frequent near word (the first in code-point order among
    equals) if that is at least ratio times as frequent; otherwise null.  ``root`` follows the forms to the
    last one and is the word itself without a form; ``n_near`` counts all near words.  No rows give no rows.
    """
    word = words[words.columns[0]]
    counted = (words.select(word.alias("word")).where(F.char_length("word") >= min_letters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    vocabulary = stored(counted, "spelling-words")
    nearest = near_words(vocabulary, min_letters // 2).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("top"))
    judged = vocabulary.join(nearest.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("top.n") >= ratio * F.col("n"), F.col("top")).alias("top"))
    judged = stored(judged.select("word", "n", "n_near", F.col("top.near").alias("form"),
                                  (-F.col("top.n")).alias("form_n")), "spelling-forms")
    most = vocabulary.agg(F.max("n")).first()[0] or min_count
    # Counts grow by ratio from form to form, which bounds their number.
    steps = int(log(max(most / min_count, 1), ratio)) + 1
    roots = with_roots(judged.where("form IS NOT NULL").select("word", "form"), steps)
    return judged.join(roots.select("word", "root").hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
