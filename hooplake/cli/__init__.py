"""Command-line interface: ``parser`` parses the arguments and ``commands`` implements the subcommands."""
