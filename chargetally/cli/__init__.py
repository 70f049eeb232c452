"""Command-line interface. For usage, run `python -m chargetally COMMAND --help`."""
