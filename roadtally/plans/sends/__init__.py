"""Delivery outcomes of sent messages and retries of failed sends."""
