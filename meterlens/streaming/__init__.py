"""Structured Streaming jobs: continuous staging of meter deliveries and document point extraction."""

from meterlens.streaming.document_stream import document_points, run_document_points
from meterlens.streaming.meter_stream import MeterStream

__all__ = ["MeterStream", "document_points", "run_document_points"]
