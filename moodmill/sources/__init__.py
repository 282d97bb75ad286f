"""Readers and writers: tables, raw corpora, labelled CSV sets, prediction logs and saved models."""
