"""Multinomial naive Bayes with leave-one-out prediction.

The model is a table of counts, so leaving an example out is a subtraction: one aggregation
gives exact leave-one-out predictions for all rows. Labels and tokens must have low
cardinality, such as sales regions or code names, because each task holds the counts in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def predict_held_out(examples: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Add ``prediction`` and its probability, ``confidence``.

    ``examples`` must have ``tokens``, a non-empty map from string to integer weight, and ``label``,
    null where unknown. It is scanned more than once. If there is no other labelled example, the
    prediction is null and the confidence is 0.
    """
    # Count each example once under the empty token to get the class priors.
    class_counts = (
        examples.filter("label IS NOT NULL")
        .selectExpr(
            "label", "explode(map_concat(tokens, map('', 1L))) AS (token, weight)"
        )
        .groupBy("label", "token")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("label")
        .agg(
            F.expr("map_from_entries(collect_list(struct(token, weight))) AS counts"),
            F.expr("sum(if(token = '', 0, weight)) AS total"),
        )
        .selectExpr("collect_list(struct(label, counts, total))")
    )
    vocab_size = examples.selectExpr("explode(tokens)").selectExpr(
        "count(DISTINCT key)"
    )
    is_own_class = "int(c.label <=> label)"
    # Skip tokens seen in no other example: they carry no signal and would favour the rarest label.
    evidence = f"""
        filter(sort_array(map_entries(tokens)),
               t -> exists(classes, c -> nvl(c.counts[t.key], 0) > {is_own_class} * t.value))"""
    scores = f"""
        transform(filter(classes, c -> c.counts[''] > {is_own_class}), c -> struct(
            aggregate(
                evidence,
                ln(c.counts[''] - {is_own_class}),
                (score, t) -> score + t.value * ln(
                    (nvl(c.counts[t.key], 0) - {is_own_class} * t.value + {smoothing}D)
                    / (c.total - {is_own_class} * token_weight + {smoothing}D * vocabulary))) AS score,
            c.label AS label))"""
    return (
        examples.withColumns(
            {"classes": class_counts.scalar(), "vocabulary": vocab_size.scalar()}
        )
        .selectExpr(
            "*",
            "aggregate(map_values(tokens), 0L, (a, b) -> a + b) AS token_weight",
            # Wrap in a generator so that it is evaluated once per row rather than once per label.
            f"explode(array({evidence})) AS evidence",
        )
        .selectExpr(*examples.columns, f"{scores} AS scores")
        .selectExpr("*", "array_max(scores) AS best")
        .selectExpr(
            *examples.columns,
            "best.label AS prediction",
            """nvl(try_divide(1D, aggregate(sort_array(scores.score), 0D,
                                            (odds, score) -> odds + exp(score - best.score))), 0D)
               AS confidence""",
        )
    )
