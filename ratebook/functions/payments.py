"""Column expressions that identify the payment channel."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook import codes
from ratebook.functions.text import normalize_text


def is_web_payment() -> Column:
    """Check whether the payment was made in the web portal. Never null: a null `medium` means a feed payment."""
    return normalize_text("medium").eqNullSafe(codes.WEB_PAYMENT_METHOD.lower())


def payment_channel() -> Column:
    """Return the payment channel: 'web' or 'feed'."""
    return F.when(is_web_payment(), "web").otherwise("feed")
