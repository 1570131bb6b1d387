"""Exception types raised by the library."""


class OptionError(ValueError):
    """A source or sink received invalid options or columns."""


class DataLossError(RuntimeError):
    """Shards or commits are missing, so continuing would skip records."""


class RefusedRowsError(RuntimeError):
    """A batch contains rows that cannot be stored; none of its rows were written."""


class ListingError(RuntimeError):
    """A shard listing is inconsistent or does not allow the requested change."""
