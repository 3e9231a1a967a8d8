"""Tests for the command-line interface."""

import pytest

from inkweave import cli


def test_option_types_are_inferred_from_defaults():
    arguments = [
        "evaluate-filter",
        "--messages",
        "in",
        "--output",
        "out",
        "--alpha",
        "0.5",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.alpha, options.denominator, options.stop_words) == (
        0.5,
        "documents",
        None,
    )


@pytest.mark.parametrize(
    "arguments", [["rank-names"], ["query", "nope", "--data=a", "--output=b"]]
)
def test_rejects_missing_options_and_unknown_queries(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)


def test_every_command_has_help(capsys):
    for command in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([command.replace("_", "-"), "--help"])
    assert "bm25_search: The ten best movies" in capsys.readouterr().out


def test_query_result_is_saved_and_can_be_shown(data_dirs, tmp_path, capsys):
    data_dir = data_dirs["awkward"]
    output = str(tmp_path)
    cli.main(
        ["--rows", "0", "query", "tail_rows", "--data", data_dir, "--output", output]
    )
    assert capsys.readouterr().out == ""
    cli.main(["show", "--folder", output, "--table", "tail_rows"])
    assert "loner" in capsys.readouterr().out


def test_export_after_rerun_writes_latest_rows_as_plain_parquet(spark, tmp_path):
    input_path, output, export_dir = (
        tmp_path / name for name in ("lists.txt", "out", "plain")
    )
    for body in ("a\tb\nb\tc\n", "a\tb\nb\td\n"):
        input_path.write_text(body)
        cli.main(
            [
                "recommend-to-everyone",
                f"--friend-lists={input_path}",
                f"--output={output}",
            ]
        )
    cli.main(
        [
            "export",
            f"--folder={output}",
            "--table=recommendations",
            f"--output={export_dir}",
        ]
    )
    assert spark.read.parquet(str(export_dir)).collect() == [("a", 1, "d", 1)]
