"""Option parsing and validation for sources and sinks."""

import logging
import re
from collections.abc import Mapping
from typing import Any

from braidlog.errors import OptionError

# Connector options often have a namespace prefix, as in "log.executor.maxRecordPerRead".
_NAMESPACE_PATTERN = re.compile(r"\A(\w+\.)?(executor|client)\.")
_ALIASES = {"endpointurl": "path", "metadata.path": "progresspath"}
_UNIT_MILLIS = {"": 1, "ms": 1, "s": 1000, "m": 60_000, "min": 60_000, "h": 3_600_000}

_logger = logging.getLogger(__name__)


class Options:
    """Case-insensitive options whose values are validated on access."""

    def __init__(self, given: Mapping[str, Any]):
        given = {name: value for name, value in given.items() if value is not None}
        self._values = {_key(name): str(value) for name, value in given.items()}
        self._unread = {_key(name): name for name in given}

    def text(self, name: str, default: str | None = None) -> str | None:
        self._unread.pop(_key(name), None)
        return self._values.get(_key(name), default)

    def required(self, name: str) -> str:
        if not (value := self.text(name, "").strip()):
            raise OptionError(f"The option {name} is required and must not be empty")
        return value

    def flag(self, name: str, default: bool) -> bool:
        value = self.text(name, str(default))
        if value.strip().lower() not in ("true", "false"):
            raise OptionError(f"The option {name} must be true or false, not {value!r}")
        return value.strip().lower() == "true"

    def number(
        self, name: str, default: int | None = None, least: int = 1
    ) -> int | None:
        if (value := self.text(name)) is None:
            return default
        if not re.fullmatch("[0-9]+", value.strip()) or int(value) < least:
            raise OptionError(
                f"The option {name} must be a number from {least} up, not {value!r}"
            )
        return int(value)

    def millis(self, name: str, default: int) -> int:
        """Parse a duration such as ``500ms`` or ``10s`` into milliseconds."""
        value = self.text(name, str(default))
        match = re.fullmatch("([0-9]+) *([a-z]*)", value.strip().lower())
        if not match or match[2] not in _UNIT_MILLIS:
            raise OptionError(
                f"The option {name} must be a time such as 10s, not {value!r}"
            )
        return int(match[1]) * _UNIT_MILLIS[match[2]]

    def among(self, *names: str) -> dict[str, str]:
        """Return the subset of the named options that are set."""
        return {name: value for name in names if (value := self.text(name)) is not None}

    def warn_of_unread(self) -> None:
        """Warn about unused options. Only names are logged, as values may contain secrets."""
        if self._unread:
            _logger.warning(
                "These options have no effect: %s", ", ".join(self._unread.values())
            )


def _key(name: str) -> str:
    unprefixed = _NAMESPACE_PATTERN.sub("", name.lower())
    return _ALIASES.get(unprefixed, unprefixed)
