"""Exceptions raised when a job's input is invalid or insufficient."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


class InputError(ValueError):
    """The job's input is invalid or insufficient; the message says what to fix."""


class NoPriceFilesError(InputError):
    """No price files were found, or none could be loaded."""


class InvalidDateError(InputError):
    """A date could not be parsed while loading in strict mode."""


class UnknownTickerError(InputError):
    """The ticker was not found. The ``available`` tickers are stored at ``path`` and listed by :meth:`tickers`."""

    def __init__(self, ticker: str, available: DataFrame, path: str):
        self.available = available
        self.path = path
        super().__init__(
            f"Ticker {ticker!r} not found. The {available.count()} available tickers are listed in {path}"
        )

    def tickers(self) -> Iterator[str]:
        """Iterate over the available tickers in sorted order, fetching one partition at a time."""
        return (
            row.ticker for row in self.available.orderBy("ticker").toLocalIterator()
        )


def require_at_least(minimum: int, **settings: int) -> None:
    """Raise :class:`InputError` for the first setting below ``minimum``."""
    for name, value in settings.items():
        if value < minimum:
            raise InputError(f"{name} must be at least {minimum}, not {value}")
