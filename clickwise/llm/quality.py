"""Quality by weak supervision: rules vote or abstain, and their agreement shows how far each can be trusted.

No labels are needed. Expectation-maximisation fits how each rule votes on good and on bad texts (Dawid and Skene,
1979), and a text is judged by its posterior probability of being good, so no single rule can reject it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from clickwise.llm.documents import sanitized_text
from clickwise.llm.quality_signals import signals
from clickwise.llm.storage import stored

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# The fit needs only the count of each pattern of votes, and there are at most 3 ** MAX_RULES of those.
MAX_RULES = 12
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# Imagined votes of each rule that agree with a text's class, abstain and disagree. They matter in tiny corpora only.
PRIOR_VOTES = {1: 2.0, 0: 2.0, -1: 0.5}


@dataclass(frozen=True)
class Rule:
    """Votes bad or good by two SQL conditions on the columns of ``signals``, and abstains if neither holds."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters <= 0.85 * word_chars", "n_letters > 0.93 * word_chars"),
    Rule("letterless_words", "n_letterless_words >= 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * n_letters"),
    Rule("repeated_phrases", "n_repeat_words > 0.3 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "vocabulary",
        "n_distinct_words <= pow(n_words, 0.8)",
        "n_distinct_words > pow(n_words, 0.88)",
    ),
    Rule(
        "function_words",
        "n_short_words <= 0.12 * n_words",
        "n_short_words BETWEEN 0.2 * n_words AND 0.6 * n_words",
    ),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "sentences",
        "n_sentence_ends = 0 OR n_words NOT BETWEEN 2 * n_sentence_ends AND 80 * n_sentence_ends",
        "n_words BETWEEN 5 * n_sentence_ends AND 35 * n_sentence_ends",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and for each rule the chance of each vote on a good and on a bad text."""

    good_share: float
    if_good: Sequence[dict[int, float]]
    if_bad: Sequence[dict[int, float]]

    def accuracies(self) -> list[float]:
        """For each rule, the chance that it is right when it votes."""
        found = []
        for good, bad in zip(self.if_good, self.if_bad, strict=True):
            right = self.good_share * good[GOOD] + (1 - self.good_share) * bad[BAD]
            wrong = self.good_share * good[BAD] + (1 - self.good_share) * bad[GOOD]
            found.append(right / (right + wrong))
        return found

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a text with these votes is good."""
        return 1 / (
            1
            + math.exp(
                -self._prior_odds() - sum(map(self._evidence, range(len(votes)), votes))
            )
        )

    def quality(self, votes: Column) -> Column:
        """``posterior`` for a column of votes."""
        log_odds = lit(self._prior_odds())
        for rule in range(len(self.if_good)):
            log_odds += lit([self._evidence(rule, vote) for vote in VOTES])[
                votes[rule] - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        return math.log(self.if_good[rule][vote] / self.if_bad[rule][vote])


def rate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """For every row: ``doc_id``, the counts of ``signals``, the rules' ``votes``, ``quality`` and ``kept``.

    The model is fitted to the votes of all rows, repeats included, and a text is kept from ``min_quality`` on.
    A null text counts as empty, which the standard rules vote against. Ids are only passed on, so they may be null
    or tie. Other columns are ignored, and an empty table gives an empty result.
    """
    voted = stored(cast_votes(docs, rules), "quality-votes")
    rated = voted.withColumn(
        "quality", fit_label_model(voted, len(rules)).quality(col("votes"))
    )
    return rated.withColumn("kept", col("quality") >= min_quality)


def cast_votes(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For every row: ``doc_id``, the counts of ``signals``, and ``votes`` in the order of ``rules``."""
    measured = docs.select("doc_id", signals(sanitized_text()).alias("signals")).select(
        "doc_id", "signals.*"
    )
    return measured.withColumn("votes", array(*(rule.vote() for rule in rules)))


def fit_label_model(voted: DataFrame, n_rules: int) -> LabelModel:
    """Fit the model to a ``votes`` column, starting from the guess that more bad votes than good mean a bad text."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"Use 1 to {MAX_RULES} rules, not {n_rules}")
    patterns = dict(
        sorted(
            (tuple(votes), count)
            for votes, count in voted.groupBy("votes").count().collect()
        )
    )
    beliefs = {votes: 1 / (1 + math.exp(-sum(votes))) for votes in patterns}
    for _ in range(MAX_ITERATIONS):
        good = {votes: count * beliefs[votes] for votes, count in patterns.items()}
        bad = {votes: count - good[votes] for votes, count in patterns.items()}
        model = LabelModel(
            good_share=(sum(good.values()) + 1) / (sum(patterns.values()) + 2),
            if_good=[
                _estimate_vote_probabilities(good, rule, GOOD)
                for rule in range(n_rules)
            ],
            if_bad=[
                _estimate_vote_probabilities(bad, rule, BAD) for rule in range(n_rules)
            ],
        )
        before, beliefs = beliefs, {votes: model.posterior(votes) for votes in patterns}
        if all(abs(beliefs[votes] - before[votes]) < TOLERANCE for votes in patterns):
            break
    return model


def _estimate_vote_probabilities(
    texts: dict[tuple[int, ...], float], rule: int, truth: int
) -> dict[int, float]:
    """How one rule votes, given the expected number of texts of the class ``truth`` with each pattern."""
    counts = {vote: PRIOR_VOTES[vote * truth] for vote in VOTES}
    for votes, expected in texts.items():
        counts[votes[rule]] += expected
    total = sum(counts.values())
    return {vote: count / total for vote, count in counts.items()}
