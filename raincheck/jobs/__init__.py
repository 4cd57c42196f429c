"""Restartable batch jobs that apply the transformations in ``raincheck.plans`` to a warehouse."""
