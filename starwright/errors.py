"""Errors that stop a job before it publishes anything."""


class StarwrightError(Exception):
    """Base class of the library's own errors."""


class ConfigurationError(StarwrightError):
    """The session lacks a setting that a job needs."""


class SchemaMismatch(StarwrightError):
    """A source does not have the columns, types or required values declared for it."""


class IntegrityError(StarwrightError):
    """Data breaks a rule that the job relies on or promises."""


class PublishConflict(StarwrightError):
    """A commit does not fit what is already published in the output folder."""


class MissingTable(StarwrightError):
    """An output folder has no published table of the name asked for."""
