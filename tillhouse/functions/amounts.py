"""Sales arithmetic: derive quantity, price or total from the other two.

Calculations are exact on decimals. With ``money_type="double"`` the same formulas apply to floating-point amounts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

from tillhouse.functions.parsing import MONEY


def derive_total(quantity: Column, price: Column, money_type: str = MONEY) -> Column:
    """Return ``quantity * price`` rounded to two decimal places, or null if it overflows ``money_type``."""
    return F.round(quantity * price, 2).try_cast(money_type)


def derive_quantity(total: Column, price: Column, money_type: str = MONEY) -> Column:
    """Return ``total / price`` truncated to a 32-bit integer, or null on overflow or a non-positive price."""
    units = call_function("div", total, price) if money_type == MONEY else total / price
    return when(price > 0, units.try_cast("int"))


def derive_price(total: Column, quantity: Column, money_type: str = MONEY) -> Column:
    """Return ``total / quantity`` rounded to two decimal places, or null if the quantity is zero."""
    return F.round(try_divide(total, quantity), 2).try_cast(money_type)


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Decimal division would keep only six places."""
    numerator, denominator = (
        col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
