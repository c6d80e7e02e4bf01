"""Test the command-line interface, focusing on exit codes."""

import json

import pytest

from cargolake.cli import build_parser
from cargolake.cli.commands import COMMANDS


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exit_info:
        build_parser().parse_args([command, "--help"])
    assert exit_info.value.code == 0
    assert command in capsys.readouterr().out
