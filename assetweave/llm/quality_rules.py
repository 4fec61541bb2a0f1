"""Text quality by weak supervision: rules vote, and their accuracies are learnt.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0).  No rule decides alone: expectation-maximisation estimates from
the votes of the whole corpus how often each rule is right, and a text is kept
if the weighted votes make it more likely good than bad.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetweave.llm.storage import stored
from assetweave.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_SPACE = "[\\x20\\x09-\\x0D]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops", "n_signs")


def _share(count: str, of: str = "n_words") -> Column:
    return F.col(count) / F.greatest(F.lit(1), F.col(of))


def _vote(value: Column, bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes from a text's counts; between the two limits a rule abstains."""
    length, capitals = _share("word_chars"), _share("n_capitals", "word_chars")
    symbols, signs, stops = _share("n_symbols"), _share("n_signs"), _share("n_stops")
    copies, repeats = _share("n_dup_lines", "n_lines"), _share("n_repeat_words")
    return {
        "word_length": _vote(length, (length < 2.5) | (length > 12), length.between(3, 10)),
        "capitals": _vote(capitals, capitals > 0.3, capitals < 0.1),
        "symbols": _vote(symbols, symbols > 0.1, symbols < 0.02),
        "signs": _vote(signs, signs > 0.7, signs < 0.4),
        "sentences": _vote(stops, (stops < 0.005) | (stops > 0.5), stops.between(0.02, 0.3)),
        "line_copies": _vote(copies, copies > 0.3, copies < 0.1),
        "repeats": _vote(repeats, repeats > 0.2, repeats < 0.05),
    }


def text_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that rules use; a null text has no words and counts 0.

    Words are separated by white space.  ``word_chars``: characters in words;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a word,
    ``n_dup_lines`` of them equal to an earlier one; ``n_repeat_words``: words
    in eight-word windows that occur twice or more in the text; ``n_capitals``:
    upper-case letters; ``n_stops``: sentence ends; ``n_signs``: other signs
    than letters, digits and white space.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = documents.drop("_words", "_lines", "_keys", "_bits", *COUNTS).withColumn("_words", F.array_remove(F.split(whole, _SPACE), "")).withColumn(
        "_lines", F.filter(F.split(whole, "\n"), lambda line: F.length(F.translate(line, " \t\v\f\r", "")) > 0))
    # A window's key has its hash above its place, so sorted keys bring equal windows together.
    counted = split.withColumn("_bits", F.length(F.bin(F.size("_words")))).withColumn("_keys", F.expr(f"""
        if(size(_words) > {WINDOW_WORDS},
           sort_array(transform(sequence(0, size(_words) - {WINDOW_WORDS}),
                                i -> shiftleft(shiftright(xxhash64(slice(_words, i + 1, {WINDOW_WORDS})), _bits), _bits) | i)),
           cast(array() as array<bigint>))"""))
    repeated = counted.withColumn("_repeated", F.expr("""
        if(size(_keys) > 1,
           filter(sequence(0, size(_keys) - 2), i -> shiftright(_keys[i] ^ _keys[i + 1], _bits) = 0),
           cast(array() as array<int>))""")).withColumn("_starts", F.expr("""
        sort_array(array_distinct(flatten(transform(_repeated, i -> array(
            _keys[i] & (shiftleft(1L, _bits) - 1), _keys[i + 1] & (shiftleft(1L, _bits) - 1))))))"""))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.concat_ws("", "_words")),
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(f"aggregate(_starts, struct(0L as n, -{WINDOW_WORDS}L as last), "
                                 f"(a, at) -> struct(a.n + least({WINDOW_WORDS}L, at - a.last) as n, at as last), a -> a.n)"),
        "n_lines": F.size("_lines"),
        "n_capitals": F.regexp_count(whole, F.lit("\\p{Lu}")),
        "n_stops": F.regexp_count(whole, F.lit("[.!?\\u3002]")),
        "n_signs": F.regexp_count(whole, F.lit("[!-/:-@\\[-`{-~]")),
    }
    return repeated.withColumns({name: value.cast("long") for name, value in counts.items()}).drop("_words", "_lines", "_keys", "_bits", "_repeated", "_starts")


def learn_accuracies(votes: DataFrame, names: list[str], rounds: int = 50) -> tuple[float, dict[str, dict[int, float]]]:
    """What the votes say, by expectation-maximisation: prior and evidence as log-odds of a good text.

    A rule's evidence is how much more often it casts each vote (-1, 0, 1) on
    good texts than on bad ones, so a rule that votes good on everything says
    nothing by that.  At the start, texts that no rule objects to count as
    good and the others as doubtful.  Only the counts of distinct vote patterns
    leave the cluster: three to the power of the number of rules at most,
    whatever the corpus.
    """
    patterns = [(tuple(row[:-1]), row[-1]) for row in votes.groupBy(*names).count().collect()]
    chances = [0.3 if -1 in pattern else 0.9 for pattern, _ in patterns]
    prior, evidence = _logit(0.9), {name: dict.fromkeys((-1, 0, 1), 0.0) for name in names}
    for _ in range(rounds if patterns else 0):
        good = sum(count * chance for (_, count), chance in zip(patterns, chances))
        bad = sum(count for _, count in patterns) - good
        prior = math.log((good + 1) / (bad + 1))
        for k, name in enumerate(names):
            for vote in evidence[name]:
                cast = [(count * chance, count * (1 - chance)) for (pattern, count), chance in zip(patterns, chances) if pattern[k] == vote]
                on_good, on_bad = (sum(x) for x in zip(*cast)) if cast else (0, 0)
                evidence[name][vote] = math.log((on_good + 1) / (good + 3)) - math.log((on_bad + 1) / (bad + 3))
        chances = [1 / (1 + math.exp(min(700, -prior - sum(evidence[name][vote] for name, vote in zip(names, pattern))))) for pattern, _ in patterns]
    return prior, evidence


def _logit(chance: float) -> float:
    return math.log(chance / (1 - chance))


def judge(counted: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``p_good`` (the chance that a text is good) and ``kept``.

    A text with fewer than 20 words, or with over 30 % of its words repeated,
    fails before any vote.  ``counted`` should be a written table, as it is
    read twice.
    """
    voted = rules()
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    prior, evidence = learn_accuracies(counted.select(*[vote.alias(name) for name, vote in voted.items()]), list(voted))
    odds = F.lit(prior)
    for name, vote in voted.items():
        odds = odds + F.when(vote < 0, evidence[name][-1]).when(vote > 0, evidence[name][1]).otherwise(evidence[name][0])
    quality = 1 / (1 + F.exp(-odds))
    return counted.withColumns({"base_failed": failed, "p_good": quality, "kept": ~failed & (quality >= 0.5)})


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of a folder."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge(stored(text_counts(documents).drop("text"), "text-counts")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "p_good")
