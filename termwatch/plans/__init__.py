"""Schedulable batch jobs. Each reads its input from storage, writes its output and can be rerun."""
