"""Waybill: ingest, load and analyse shipment events with Spark."""

__version__ = "0.2.0"
