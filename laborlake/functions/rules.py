"""Column expressions that label rows by evaluating named rules."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    (name, condition), *remaining_rules = rules.items()
    label = F.when(condition, name)
    for name, condition in remaining_rules:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array."""
    return F.concat(
        *(
            F.when(condition, F.array(F.lit(name))).otherwise(F.array())
            for name, condition in rules.items()
        )
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. Never null, so its negation selects exactly the remaining rows."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to avoid repeated evaluation.

    Spark inlines a projected expression into every filter that references it, but does not inline
    generator output. This matters for expensive expressions that are referenced many times.
    """
    return F.explode(F.array(expr))
