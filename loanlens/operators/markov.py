"""Hitting probabilities: the probability that a Markov chain ever reaches a set of target states.

Each iteration squares the transition matrix, which doubles the number of steps covered. A cycle
with a one-in-a-million exit probability therefore converges in about 25 iterations.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from loanlens.operators.joins import with_group_aggregates
from loanlens.sources.scratch import materialize, temporary_tables


def _remove_self_loops(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay the outcome, and renormalise the outgoing rates."""
    outgoing_df = transitions.filter(
        ~col("source").eqNullSafe(col("goal")) & (col("rate") > 0)
    )
    merged_df = outgoing_df.groupBy("source", "goal", "reached").agg(
        F.sum("rate").alias("rate")
    )
    rates_with_totals = with_group_aggregates(
        merged_df, ["source"], F.sum("rate").alias("total")
    )
    return rates_with_totals.withColumn("rate", col("rate") / col("total")).drop(
        "total"
    )


def _square_transitions(transitions: DataFrame) -> DataFrame:
    """Compute two-step transitions. A first step into an absorbing state gets a null ``goal``."""
    next_transitions = transitions.toDF(
        "goal", "next_goal", "next_reached", "next_rate"
    )
    return transitions.join(next_transitions, "goal", "left").select(
        "source",
        col("next_goal").alias("goal"),
        coalesce("next_reached", "reached").alias("reached"),
        (col("rate") * coalesce("next_rate", lit(1.0))).alias("rate"),
    )


def _measure_progress(transitions: DataFrame) -> tuple[int, float]:
    """Return the number of states known to reach a target and the total rate into those states."""
    states = transitions.groupBy(
        when(col("reached"), col("source")).otherwise(col("goal"))
    ).agg(
        bool_or("reached").alias("reaches"),
        F.sum(when(~col("reached"), col("rate"))).alias("incoming"),
    )
    reaching_count, residual_mass = (
        states.filter("reaches").agg(count("*"), F.sum("incoming")).first()
    )
    return reaching_count, residual_mass or 0.0


def compute_hitting_probability(
    rates: DataFrame,
    targets: Collection[str],
    final: Collection[str] = (),
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return every ``state`` of a chain with ``chance``, its probability of ever reaching a target.

    Args:
        rates: DataFrame with three columns: source state, destination state and transition rate.
        targets: Target states.
        final: Other states to treat as absorbing, regardless of their outgoing rates.
        tolerance: Maximum amount by which a probability may be underestimated.
    """
    with temporary_tables(rates.sparkSession) as materialize_temp:
        rates = materialize_temp(rates.toDF("source", "goal", "rate"))
        hits_target = col("goal").isin(*targets)
        destination_columns = {
            "goal": when(~hits_target, col("goal")),
            "reached": hits_target,
        }
        transitions = rates.filter(~col("source").isin(*targets, *final)).withColumns(
            destination_columns
        )
        previous_count = -1
        while True:
            transitions = materialize_temp(_remove_self_loops(transitions))
            reaching_count, residual_mass = _measure_progress(transitions)
            # Once the set of states that reach a target stops growing, only transitions into
            # that set can increase a hitting probability.
            if reaching_count == previous_count and residual_mass <= tolerance:
                break
            transitions, previous_count = (
                _square_transitions(transitions),
                reaching_count,
            )
        probabilities = (
            transitions.filter("reached")
            .select("source", "rate")
            .toDF("state", "chance")
        )
        states = rates.select(
            explode(array("source", "goal")).alias("state")
        ).distinct()
        probability = coalesce("chance", col("state").isin(*targets).cast("double"))
        state_probabilities = states.join(probabilities, "state", "left")
        return materialize(
            state_probabilities.withColumn("chance", probability), "chances"
        )
