"""Batch jobs. Each module runs on its own (``python -m pickwise.plans.<job>``)
with locations as arguments, and also exposes functions that run the job over
a folder of stored tables and return its main result."""
