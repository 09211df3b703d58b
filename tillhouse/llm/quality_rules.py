"""Quality rules as a short-circuit cascade, in built-in expressions only.

On a sample, every rule is timed and its rejections are recorded. The rules are then ordered so that
the next one always rejects the most of the remaining documents per unit of cost (Babu et al.,
2004). On the corpus a document stops at the first rule that it breaks. The order changes only how
much work that takes and which rule gets the credit, never whether a document is kept.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, reflect, struct, when

from tillhouse.llm.columns import let, with_fields
from tillhouse.llm.sampling import SampleLimits, sampling_columns, draw_sample
from tillhouse.llm.text_measures import measure, with_measures


@dataclass(frozen=True)
class Rule:
    """A condition on some ``text_measures`` that rejects a document."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def broken(self, text: Column | str, known: Collection[str] = ()) -> Column:
        """Whether a text breaks the rule. ``known`` measures are read from their columns."""
        values = (
            col(name) if name in known else measure(name, text)
            for name in self.measures
        )
        return coalesce(self.rejects(*values), lit(False))


@dataclass(frozen=True)
class CascadeStep:
    """A rule in its place: its cost per text, and the share it rejects of those that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _exceeds_percent(percent: int) -> Callable[[Column, Column], Column]:
    return lambda part, whole: 100 * part > percent * whole


TOO_SHORT = Rule("too_short", ("n_words",), lambda words: words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", ("n_repeat_words", "n_words"), _exceeds_percent(50)
)

# Mostly after the filters of Rae et al. (2021), without those that suit only English.
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("symbols", ("n_symbols", "n_words"), _exceeds_percent(10)),
    Rule(
        "word_length",
        ("word_chars", "n_words"),
        lambda chars, n: ~chars.between(2 * n, 12 * n),
    ),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), _exceeds_percent(50)),
    Rule(
        "few_letters",
        ("n_lettered_words", "n_words"),
        lambda some, n: 100 * some < 70 * n,
    ),
    Rule("capitals", ("n_capitals", "word_chars"), _exceeds_percent(50)),
    Rule("list_lines", ("n_list_lines", "n_lines"), _exceeds_percent(90)),
    Rule("cut_off_lines", ("n_cut_off_lines", "n_lines"), _exceeds_percent(30)),
)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    text: str = "text",
    known: Sequence[str] = (),
    limits: SampleLimits = SampleLimits(texts=1_000),
) -> list[CascadeStep]:
    """Order rules by what they cost and reject on a sample of whole texts, within ``limits``.

    ``known`` names the measures that will be there as columns anyway, and so cost nothing. Rules
    that reject nothing more go by cost. Ties, as on an empty table, keep the given order.
    """
    sample = draw_sample(
        documents.select(*sampling_columns(text), lit(0).alias("label")), limits
    )
    texts = sample.texts(documents, text)
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: Rule) -> Column:
        # Inside a lambda the fields are evaluated in order, and rules share no subexpressions.
        return let(
            col("text"), lambda own: struct(clock, rule.broken(own, known), clock)
        )

    measured = with_measures(texts, known) if known else texts
    trials = measured.select(*map(trial, rules)).collect()
    costs = [
        _trimmed_mean([row[n][2] - row[n][0] for row in trials])
        for n in range(len(rules))
    ]
    rejections = [
        {at for at, row in enumerate(trials) if row[n][1]} for n in range(len(rules))
    ]
    return order_rules(rules, costs, rejections, len(trials))


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    rejections: Sequence[set[int]],
    sampled: int,
) -> list[CascadeStep]:
    """Greedily by rejections per cost, counting only the sampled texts that are still left."""
    left, waiting, steps = set(range(sampled)), list(range(len(rules))), []
    while waiting:
        best = max(
            waiting, key=lambda n: (len(rejections[n] & left) / costs[n], -costs[n])
        )
        share = len(rejections[best] & left) / max(len(left), 1)
        steps.append(CascadeStep(rules[best], costs[best], share))
        left -= rejections[best]
        waiting.remove(best)
    return steps


def apply_cascade(
    documents: DataFrame,
    cascade: Sequence[CascadeStep],
    text: str = "text",
    known: Collection[str] = (),
) -> DataFrame:
    """Add ``kept`` and the first broken rule as ``rejected_by``, in place of any such columns.

    A null text is judged as an empty one. Every row stays, repeated or not, and an empty cascade
    keeps all documents.
    """
    # ``coalesce`` evaluates its arguments only until one of them is not null.
    verdicts = (when(step.rule.broken(text, known), step.rule.name) for step in cascade)
    rejected_by = coalesce(*verdicts, lit(None).cast("string")).alias("rejected_by")
    judged = with_fields(documents, struct(rejected_by))
    return judged.withColumn("kept", col("rejected_by").isNull())


def _trimmed_mean(nanoseconds: list[int]) -> float:
    """The mean without the slowest twentieth, which holds the JVM's pauses and warming up."""
    kept = sorted(nanoseconds)[: len(nanoseconds) - len(nanoseconds) // 20]
    return max(fmean(kept or [0]), 1.0)
