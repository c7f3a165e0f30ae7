"""Catalog settings shared by the compile, policy and change jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CatalogSettings:
    """Configuration that is not data.

    common_prepend / common_append: filters, verbatim rule text, put before and
    after a route's own filters when the route uses common filters.
    star_patterns: a non-admin's star URI must wholly match every pattern.
    admin_teams: teams whose members act as administrators.
    read_scopes / write_scopes / admin_scopes: a principal has a scope level
    when its scopes overlap the configured set.
    activation_delay_minutes: added to a create's time when it names no
    activate_at.
    """

    common_prepend: tuple[str, ...] = ("prepend(1)", "prepend(2)")
    common_append: tuple[str, ...] = ("append(1)", "append(2)")
    star_patterns: tuple[str, ...] = ("^/api/.*$",)
    admin_teams: tuple[str, ...] = ("team_admin",)
    read_scopes: tuple[str, ...] = ("route.read",)
    write_scopes: tuple[str, ...] = ("route.write",)
    admin_scopes: tuple[str, ...] = ("route.admin",)
    activation_delay_minutes: int = 1
    # Above this many hosts the host dimension is joined instead of being
    # shipped to tasks as a lookup map.
    host_map_limit: int = 50_000
    # Number of salt buckets that spread hot prefix keys (the catch-all star
    # path '/') over several tasks in collision joins without a host key.
    collision_salt: int = 16
    # In-batch decisions that depend on earlier commands are taken in rounds;
    # a batch needing more rounds than this fails instead of looping.
    max_rounds: int = 64
    extra: dict = field(default_factory=dict, compare=False, hash=False)


DEFAULT_SETTINGS = CatalogSettings()
