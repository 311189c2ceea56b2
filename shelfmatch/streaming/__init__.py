"""Structured Streaming jobs that incrementally update tables from incoming files, updates and requests."""

from shelfmatch.streaming.base import StreamJob
from shelfmatch.streaming.files import CatalogIngest, DictionaryBuilder
from shelfmatch.streaming.listings import CurrentLinks, ListingMatches, VocabularyDrift
from shelfmatch.streaming.requests import RequestQuality

__all__ = [
    "CatalogIngest",
    "CurrentLinks",
    "DictionaryBuilder",
    "ListingMatches",
    "RequestQuality",
    "StreamJob",
    "VocabularyDrift",
]
