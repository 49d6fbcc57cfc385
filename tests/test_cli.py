"""The command line: schedule arithmetic and a report run end to end."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow.parquet as pq

from snapwide.__main__ import main

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_next_run(capsys):
    assert main(["next-run", "--after", "2024-02-28T23:59:59"]) == 0
    assert capsys.readouterr().out.strip() == "2024-02-29T04:12:00"


def test_report_command(data_root, scratch_dir):
    out = f"{scratch_dir}/funnel"
    done = subprocess.run([sys.executable, "-m", "snapwide", "report", "position_join_funnel",
                           f"{data_root}/sf0.001", out],
                          capture_output=True, text=True, timeout=600,
                          env={**os.environ, "PYTHONPATH": ROOT}, cwd=ROOT)
    assert done.returncode == 0, done.stderr[-2000:]
    assert pq.read_table(out).num_rows == 8


def test_refresh_and_export_commands(data_root, scratch_dir):
    env = {**os.environ, "PYTHONPATH": ROOT}
    folder = f"{data_root}/sf0.001"
    target = f"{scratch_dir}/positions"
    for cmd in (["refresh", folder, target, "--run-ts", "2027-01-09T04:12:00"],
                ["export-lanes", folder, f"{scratch_dir}/lanes", "--run-ts",
                 "2027-01-09T04:12:00"]):
        done = subprocess.run([sys.executable, "-m", "snapwide", *cmd], capture_output=True,
                              text=True, timeout=900, env=env, cwd=scratch_dir)
        assert done.returncode == 0, done.stderr[-2000:]
    versions = [p for p in os.listdir(target) if p.startswith("v-")]
    assert len(versions) == 1
    data = pq.read_table(f"{target}/{versions[0]}")
    assert data.num_columns == 60 and data.num_rows > 0
    lanes = [p for p in os.listdir(f"{scratch_dir}/lanes") if p.startswith("v-")]
    assert any(d.startswith("lane=") for d in os.listdir(f"{scratch_dir}/lanes/{lanes[0]}"))


def test_delta_command(data_root, scratch_dir):
    env = {**os.environ, "PYTHONPATH": ROOT}
    folder = f"{data_root}/sf0.001"
    target = f"{scratch_dir}/positions"
    for cmd in (["refresh", folder, target, "--run-ts", "2027-01-09T04:12:00"],
                ["delta", target, f"{scratch_dir}/delta"]):
        done = subprocess.run([sys.executable, "-m", "snapwide", *cmd], capture_output=True,
                              text=True, timeout=900, env=env, cwd=scratch_dir)
        assert done.returncode == 0, done.stderr[-2000:]
    delta = pq.read_table(f"{scratch_dir}/delta")
    snapshot = pq.read_table(f"{target}/{[p for p in os.listdir(target) if p.startswith('v-')][0]}")
    # A first version has no predecessor: every row is an insert.
    assert delta.num_rows == snapshot.num_rows
    assert set(delta.column("change_type").to_pylist()) == {"insert"}
