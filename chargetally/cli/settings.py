"""Parse feed configuration from TOML, which keeps site-specific constants out of the code."""

import tomllib
from dataclasses import fields, replace

from chargetally.plans.feeds import ALL_FEEDS, Feed, OperatingRoomConfig
from chargetally.schemas import InputError

KINDS = {feed.name: feed for feed in ALL_FEEDS}


def _require_string(value: object, setting: str) -> str:
    if not isinstance(value, str):
        raise InputError(
            f"{setting} must be quoted text, so that leading zeros survive"
        )
    return value


def _parse_operating_room(value: object) -> OperatingRoomConfig | None:
    if value is False:
        return None
    if not isinstance(value, dict) or not {"org", "dep_id"} <= value.keys() <= {
        "org",
        "dep_id",
        "cpt",
    }:
        raise InputError(
            "operating_room must be false or a table of org, dep_id and optionally cpt"
        )
    return OperatingRoomConfig(
        **{key: _require_string(field_value, key) for key, field_value in value.items()}
    )


def _parse_feed(name: str, config: dict) -> Feed:
    kind = config.get("kind", name)
    if kind not in KINDS:
        raise InputError(f"feed {name} needs a kind, one of {', '.join(KINDS)}")
    defaults, overrides = KINDS[kind], {}
    for setting in config.keys() - {"kind"}:
        value = config[setting]
        if setting not in {field.name for field in fields(defaults)} - {"name"}:
            raise InputError(f"a feed of kind {kind} has no setting {setting}")
        if setting == "operating_room":
            overrides[setting] = _parse_operating_room(value)
        elif isinstance(getattr(defaults, setting), tuple):
            overrides[setting] = tuple(
                _require_string(item, setting)
                for item in (value if isinstance(value, list) else [value])
            )
        else:
            overrides[setting] = _require_string(value, setting)
    return replace(defaults, name=name, **overrides)


def parse_feeds(toml: str) -> tuple[Feed, ...]:
    """Parse one feed per TOML table. `kind` defaults to the table name; other keys override that kind's defaults."""
    return tuple(
        _parse_feed(name, config) for name, config in tomllib.loads(toml).items()
    )
