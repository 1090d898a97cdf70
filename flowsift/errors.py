"""Custom exceptions raised by flowsift."""


class FlowsiftError(Exception):
    """Base class for all flowsift exceptions."""


class SettingsError(FlowsiftError, ValueError):
    """A setting or option is unknown or out of range."""


class UnsupportedYearError(SettingsError):
    """The dataset year has no known feature schema."""


class MissingInputError(FlowsiftError):
    """A required table, column, model or document is missing."""


class InvalidBundleError(FlowsiftError):
    """Saved models are incompatible with each other, their features or their classes."""


class NotEnoughDataError(FlowsiftError):
    """The input is valid but has too little data for fitting or training."""


class NoStrategyError(FlowsiftError):
    """No ensemble strategy meets the precision, recall and false positive rate criteria."""


class TooLargeError(FlowsiftError):
    """An object that must fit on one machine, such as a model, exceeds its size limit."""
