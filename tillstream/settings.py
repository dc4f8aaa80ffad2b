"""Job settings, with defaults taken from the environment."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

from tillstream.schema import DEFAULT_TOPIC

DEFAULT_TRIGGER = "10 seconds"
DEFAULT_RETENTION_HOURS = 168
DEFAULT_PARTITIONS = 3
DEFAULT_GROUP = "debug-consumer"

# Maps each setting to its environment variable and parser.
_ENV_VARS = {
    "source": ("KAFKA_BOOTSTRAP_SERVERS", str),
    "topic": ("KAFKA_TOPIC", str),
    "group_id": ("KAFKA_GROUP_ID", str),
    "partitions": ("KAFKA_NUM_PARTITIONS", int),
    "table_path": ("DELTA_OUTPUT_PATH", str),
    "table_format": ("TABLE_FORMAT", str),
    "checkpoint_path": ("CHECKPOINT_PATH", str),
    "retention_hours": ("DELTA_RETENTION_HOURS", float),
    "trigger": ("SPARK_TRIGGER_INTERVAL", str),
    "app_name": ("SPARK_APP_NAME", str),
    "master": ("SPARK_MASTER", str),
}


class MissingSettingError(ValueError):
    """Raised when neither the caller nor the environment provides a required setting."""


@dataclass(frozen=True)
class Settings:
    """Source, sink and runtime settings for the jobs.

    The table and checkpoint paths have no default, as a hardcoded path would be machine-specific.
    """

    source: str = "localhost:9092"
    topic: str = DEFAULT_TOPIC
    group_id: str = DEFAULT_GROUP
    partitions: int = DEFAULT_PARTITIONS
    table_path: str | None = None
    table_format: str | None = None
    checkpoint_path: str | None = None
    retention_hours: float = DEFAULT_RETENTION_HOURS
    trigger: str = DEFAULT_TRIGGER
    app_name: str = "tillstream"
    master: str | None = None

    @classmethod
    def resolve(
        cls, environment: Mapping[str, str] = os.environ, **overrides: object
    ) -> "Settings":
        """Resolve settings in order of precedence: ``overrides``, environment, then defaults."""
        values = {
            name: parse(environment[env_var])
            for name, (env_var, parse) in _ENV_VARS.items()
            if environment.get(env_var)
        }
        values.update(
            {name: value for name, value in overrides.items() if value is not None}
        )
        return cls(**values)

    def require(self, name: str) -> str:
        """Return a required setting, raising ``MissingSettingError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise MissingSettingError(
                f"{name} is not set: pass it or set {_ENV_VARS[name][0]}"
            )
        return value
