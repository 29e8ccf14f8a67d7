"""Row-level expressions for trading pairs, prices and returns. No result is NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMISSION_TOLERANCE = 0.001


def pair_symbol(ticker: Column | str, base_currency: Column | str) -> Column:
    """Concatenate the ticker and base currency into a trading pair symbol."""
    return F.concat(ticker, base_currency)


def simple_return(close: Column, previous_close: Column) -> Column:
    """Compute the relative change in the close, or null if the previous close is zero."""
    return F.try_divide(close, previous_close) - 1


def log_ratio(close: Column, previous_close: Column) -> Column:
    """Compute the log return if both closes are positive, otherwise null."""
    return F.when(
        (close > 0) & (previous_close > 0), F.log(F.try_divide(close, previous_close))
    )


def gain_loss(change: Column) -> tuple[Column, Column]:
    """Split a price change into non-negative gain and loss columns. Nulls propagate."""
    return F.when(change <= 0, 0.0).otherwise(change), F.when(
        change >= 0, 0.0
    ).otherwise(-change)


def price_direction(change: Column) -> Column:
    """Return 1 for a positive change, -1 for a negative change and 0 for zero or null."""
    return F.when(change > 0, 1).when(change < 0, -1).otherwise(0)


def direction_label(
    forward_return: Column, commission_tol: Column | float = COMMISSION_TOLERANCE
) -> Column:
    """Label returns strictly above the tolerance as 1 and all others, including null, as 0."""
    return F.when(forward_return > commission_tol, 1).otherwise(0)
