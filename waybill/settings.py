"""Settings validation, so that a misconfigured job fails before it reads or writes anything."""


class SettingsError(ValueError):
    """A setting is missing or unsafe."""


def require_settings(**settings: object) -> None:
    """Raise a single error listing every setting that is unset or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or (isinstance(value, str) and not value.strip())
    ]
    if missing:
        raise SettingsError(f"Missing required settings: {', '.join(missing)}")


def require_choice(name: str, value: object, choices: tuple[str, ...]) -> None:
    """Raise unless the setting has one of the allowed values."""
    if value not in choices:
        raise SettingsError(
            f"{name} must be one of {', '.join(choices)}, not {value!r}"
        )
