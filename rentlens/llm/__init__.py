"""Corpus operators for preparing text that language models are trained on.

Each module holds one operator with its own general interface. ``queries``
applies them to the tables ``documents``, ``labels`` and ``benchmark`` of a
folder, and ``corpus_pipeline.py`` at the top of the repository chains five
of them into a cleaning run.
"""
