"""Preparation of text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``queries`` applies every operator to the tables of one input folder.
"""
