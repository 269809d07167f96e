"""DuckDB SQL stating what each report returns, over views named after the tables.

These are executable specifications used to test the Spark operators; each file
is named after the result it computes and uses the operators' default
parameters. Timestamps are compared as naive UTC.
"""

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
