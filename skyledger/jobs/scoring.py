"""Write a model's predictions and its error metrics on held-out days."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_predictions_and_errors(
    warehouse: Warehouse,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``reports/<name>`` and ``reports/<name>_errors`` and return the stored predictions.

    ``evaluate`` aggregates predictions into ``tested``, ``model_error`` and ``baseline_error``.
    """
    stored_predictions = warehouse.write_report(name, predictions)
    metrics = warehouse.write_report(f"{name}_errors", evaluate(stored_predictions))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s on %s held-out days: error %s, baseline %s", name, *metrics.first()
        )
    return stored_predictions
