"""DuckDB SQL stating the expected result of the jobs in :mod:`fleetrecon.jobs`.

Each constant states, in plain SQL over the input tables registered as views under their
names, what the job of the same name returns with its default parameters (the latest night
present in the exports, run time 03:00 the next morning).  The tests run both and compare.
The SQL is built from a few shared fragments: the missing-value tokens, the default night, a
feed's staged rows and a feed's winners.
"""

from __future__ import annotations

from fleetrecon.spec import (
    CLOUD_TEXT_COLUMNS,
    DIMENSION_WIDTHS,
    MISSING_TOKENS,
    ONPREM_TEXT_COLUMNS,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
)

TOKENS = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + "]"
NIGHTS = (
    "(select distinct snapshot_date from (select snapshot_date from cloud_export "
    "union all select snapshot_date from onprem_export))"
)
NIGHT = f"(select max(snapshot_date) from {NIGHTS})"
RUN_TIME = f"(({NIGHT} + interval 1 day)::timestamp + interval 3 hour)"

_TEXT = {"cloud": CLOUD_TEXT_COLUMNS, "onprem": ONPREM_TEXT_COLUMNS}
_RECENCY = {"cloud": "last_check_in", "onprem": "last_online_time"}


def tok(x: str) -> str:
    """The value, NULL when it is a missing-value token."""
    return f"(case when list_contains({TOKENS}, {x}) then null else {x} end)"


def skey(x: str) -> str:
    """Match key of an already staged serial."""
    return f"(case when trim({x}, ' ') <> '' then upper(trim({x}, ' ')) end)"


def rid(x: str) -> str:
    """Integer resource id of a raw text."""
    return (
        f"(case when regexp_full_match({x}, '[0-9]+(\\.0)?') "
        f"then try_cast(regexp_extract({x}, '^([0-9]+)', 1) as integer) end)"
    )


def staged_cols(feed: str) -> str:
    cols = []
    for c in _TEXT[feed]:
        cols.append(f"{rid(c) if c == 'resource_id' else tok(c)} as {c}")
    return ", ".join(cols)


def night_rows(feed: str, night: str = NIGHT) -> str:
    t = f"{feed}_export"
    return (
        f"(select * from {t} where snapshot_date = "
        f"(select max(snapshot_date) from {t} where snapshot_date <= {night}))"
    )


def parsed(x: str) -> str:
    iso = (
        f"case when regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"then try_strptime({x}, '%Y-%m-%d %H:%M:%S') end"
    )
    us = (
        f"case when regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} (AM|PM)') "
        f"then try_strptime({x}, '%m/%d/%Y %I:%M:%S %p') end"
    )
    return f"coalesce({iso}, {us})"


def winners(feed: str, name: str, night: str = NIGHT, by: str = "text", keep_all=False) -> str:
    """CTEs ``{name}_k`` (distinct keyed rows with rank) and ``{name}`` (rank-1 rows)."""
    rec = _RECENCY[feed]
    if by == "text":
        order = f"({rec} is not null) desc, {rec} desc"
    else:
        order = f"(recency_time is not null) desc, recency_time desc"
    return f"""{name}_rows as (
  select distinct source_file, row_in_file, landed_at, {staged_cols(feed)}
  from {night_rows(feed, night)}
), {name}_k as (
  select *, row_number() over (partition by serial_key order by {order},
           landed_at desc, source_file desc, row_in_file desc) as rn,
         count(*) over (partition by serial_key) as n_rows
  from (select *, {skey('serial_number')} as serial_key, {parsed(rec)} as recency_time
        from {name}_rows) where serial_key is not null
), {name} as (select * from {name}_k where rn = 1)"""


UNIFIED = f"""with {winners('cloud', 'c')}, {winners('onprem', 'p')}
select coalesce(c.serial_key, p.serial_key) as ssot_serial_number,
  coalesce(c.device_name, p.name) as ssot_hostname,
  c.azure_ad_device_id, p.resource_id as sccm_resource_id,
  c.manufacturer as hardware_manufacturer, c.model as hardware_model,
  coalesce(c.os, p.operating_system) as os_family,
  coalesce(c.os_version, p.operating_system_build) as os_build_version,
  coalesce(c.primary_user_email, p.primary_users) as primary_user_email,
  case when p.serial_key is not null then 1 else 0 end as in_sccm,
  case when c.serial_key is not null then 1 else 0 end as in_intune,
  c.compliance as compliance_status
from c full outer join p on c.serial_key = p.serial_key"""

_VIOLATION_CHECKS = ["case when ssot_hostname is null then 'hostname_null' end"] + [
    f"case when length({c}) > {w} then 'width_{c}' end" for c, w in DIMENSION_WIDTHS
]
VIOLATIONS = f"""with u as ({UNIFIED})
select ssot_serial_number, rule from (
  select ssot_serial_number, unnest([{', '.join(_VIOLATION_CHECKS)}]) as rule from u
) where rule is not null"""

PASSING = f"""(select * from ({UNIFIED}) where ssot_serial_number not in
  (select ssot_serial_number from ({VIOLATIONS})))"""

NEW_KEYS = f"""(select ssot_serial_number,
   (select coalesce(max(ssot_device_key), 0) from endpoint_dim)
     + row_number() over (order by ssot_serial_number) as ssot_device_key
 from {PASSING} s
 where ssot_serial_number not in (select ssot_serial_number from endpoint_dim))"""

_ATTRS = (
    "ssot_hostname", "azure_ad_device_id", "sccm_resource_id", "hardware_manufacturer",
    "hardware_model", "os_family", "os_build_version", "primary_user_email", "in_sccm",
    "in_intune", "compliance_status",
)

RECONCILED = f"""(select d.ssot_device_key, d.ssot_serial_number,
   {', '.join(f'case when s.ssot_serial_number is not null then s.{a} else d.{a} end as {a}' for a in _ATTRS)},
   d.last_seen_date,
   case when s.ssot_serial_number is not null then {RUN_TIME} else d.modified_date end as modified_date
 from endpoint_dim d left join {PASSING} s on d.ssot_serial_number = s.ssot_serial_number
 union all
 select k.ssot_device_key, s.ssot_serial_number, {', '.join(f's.{a}' for a in _ATTRS)},
   null::timestamp as last_seen_date, {RUN_TIME} as modified_date
 from {PASSING} s join {NEW_KEYS} k on s.ssot_serial_number = k.ssot_serial_number)"""


def view(dim: str = "endpoint_dim") -> str:
    return f"""(select ssot_device_key, ssot_serial_number, ssot_hostname, azure_ad_device_id,
   sccm_resource_id, hardware_manufacturer, hardware_model, os_family, os_build_version,
   coalesce(primary_user_email, 'unassigned@example.invalid') as primary_user_email,
   in_sccm, in_intune,
   case when in_sccm = 1 and in_intune = 1 then 'Co-Managed (Both)'
        when in_sccm = 1 and in_intune = 0 then 'SCCM-Only (Legacy)'
        when in_sccm = 0 and in_intune = 1 then 'Intune-Only (Cloud)'
        else 'Orphaned/Stale' end as management_state,
   case when primary_user_email is null or trim(primary_user_email, ' ') = ''
        then 'Unassigned Device' else 'Assigned to User' end as identity_assignment_status,
   coalesce(compliance_status, 'Unknown/Not Enrolled') as clean_compliance_status,
   modified_date as last_sync_timestamp,
   compliance_status as stored_compliance_status
 from {dim})"""


def kpi_select(group: str = "") -> str:
    g = f"{group}, " if group else ""
    return f"""select {g}count(*)::bigint as total_endpoints,
  coalesce(count(*) filter (where management_state in ('Intune-Only (Cloud)', 'Co-Managed (Both)'))::double
           / nullif(count(*), 0), 0.0) as modern_management_rate,
  coalesce(count(*) filter (where lower(rtrim(clean_compliance_status, ' ')) = 'compliant')::double
           / nullif(count(*), 0), 0.0) as os_compliance_rate,
  count(*) filter (where identity_assignment_status = 'Unassigned Device')::bigint
    as unassigned_devices_count,
  'Last Sync: ' || coalesce(strftime(max(last_sync_timestamp), '%Y-%m-%d %I:%M %p'), 'Unknown')
    as last_sync_display"""


def pct(n: str, d: str) -> str:
    """n * 100 / d rounded half up to 2 places, exactly (integer arithmetic)."""
    return f"(case when {d} = 0 then null else (({n}) * 20000 + ({d})) // (2 * ({d})) / 100 end)::decimal(5,2)"


STATE_LABEL = """case when in_sccm = 1 and in_intune = 1 then 'Co-Managed (Both)'
  when in_sccm = 1 and in_intune = 0 then 'SCCM-Only (Legacy)'
  when in_sccm = 0 and in_intune = 1 then 'Intune-Only (Cloud)'
  else 'Orphaned/Error State' end"""

# --- queries -------------------------------------------------------------------------------

STAGE_CLOUD_EXPORT = f"""select source_file, row_in_file, {staged_cols('cloud')},
  {RUN_TIME} as ingested_at
from cloud_export where snapshot_date = {NIGHT}"""

STAGE_ONPREM_EXPORT = f"""select source_file, row_in_file, {staged_cols('onprem')},
  {RUN_TIME} as ingested_at
from onprem_export where snapshot_date = {NIGHT}"""

NORMALIZE_SERIALS = f"""select raw_serial, {skey(tok('raw_serial'))} as serial_key from (
  select distinct serial_number as raw_serial from (
    select serial_number from cloud_export union all select serial_number from onprem_export)
  where serial_number is not null)"""

NORMALIZE_SERIALS_LOOSE = f"""select raw_serial,
  upper(regexp_replace({tok('raw_serial')},
    '^[\\t\\n\\x{{0B}}\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+|[\\t\\n\\x{{0B}}\\f\\r \\x{{1C}}-\\x{{1F}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+$',
    '', 'g')) as loose_key
from (select distinct serial_number as raw_serial from (
    select serial_number from cloud_export union all select serial_number from onprem_export)
  where serial_number is not null)"""

LATEST_PER_SERIAL = f"""with {winners('cloud', 'c')}, {winners('onprem', 'p')}
select 'cloud' as feed, serial_key, source_file, row_in_file, n_rows from c
union all
select 'onprem', serial_key, source_file, row_in_file, n_rows from p"""

LATEST_PER_SERIAL_PARSED = f"""with {winners('cloud', 'c', by='parsed')},
  {winners('onprem', 'p', by='parsed')}
select 'cloud' as feed, serial_key, source_file, row_in_file, recency_time, n_rows from c
union all
select 'onprem', serial_key, source_file, row_in_file, recency_time, n_rows from p"""

DUPLICATE_RANKING = f"""with {winners('cloud', 'c')}, {winners('onprem', 'p')}
select 'cloud' as feed, source_file, row_in_file, serial_key, rn::int as rank, n_rows,
  last_check_in is not null as has_recency from c_k where n_rows >= 2
union all
select 'onprem', source_file, row_in_file, serial_key, rn::int, n_rows,
  last_online_time is not null from p_k where n_rows >= 2"""

BLANK_KEY_REJECTS = f"""select distinct 'cloud' as feed, source_file, row_in_file, snapshot_date,
  serial_number as raw_serial from cloud_export where {skey(tok('serial_number'))} is null
union all
select distinct 'onprem', source_file, row_in_file, snapshot_date, serial_number
from onprem_export where {skey(tok('serial_number'))} is null"""

UNIFIED_STAGING = UNIFIED
CONSTRAINT_VIOLATIONS = VIOLATIONS
ASSIGN_SURROGATE_KEYS = f"select * from {NEW_KEYS}"

UPSERT_DIMENSION = f"""select d.ssot_serial_number, d.ssot_device_key,
  case when s.ssot_serial_number is not null then 'updated' else 'untouched' end as action
from endpoint_dim d left join {PASSING} s on d.ssot_serial_number = s.ssot_serial_number
union all
select ssot_serial_number, ssot_device_key, 'inserted' from {NEW_KEYS}"""

RECONCILE_ENDPOINTS = f"select * from {RECONCILED}"

REPORTING_VIEW = f"select * exclude (stored_compliance_status) from {view()}"

STATE_AUDIT = f"""select in_sccm, in_intune, {STATE_LABEL} as management_state,
  count(*)::bigint as device_count,
  {pct('count(*)', '(select count(*) from endpoint_dim)')} as percentage_of_fleet
from endpoint_dim group by in_sccm, in_intune"""

GAP_AUDIT = f"""select count(*)::bigint as total_reconciled_assets,
  count(*) filter (where ssot_serial_number is null or trim(ssot_serial_number, ' ') = '')::bigint
    as missing_serial_numbers,
  count(*) filter (where ssot_hostname is null or trim(ssot_hostname, ' ') = '')::bigint
    as missing_hostnames,
  count(*) filter (where primary_user_email is null)::bigint as unassigned_devices_count,
  {pct("count(*) filter (where primary_user_email is not null and lower(rtrim(primary_user_email, ' ')) <> 'unassigned@example.invalid')", 'count(*)')}
    as user_association_completeness_rate
from endpoint_dim"""

STALE_AUDIT = """select ssot_hostname, ssot_serial_number, primary_user_email,
  case when in_sccm = 1 and in_intune = 0 then 'SCCM'
       when in_sccm = 0 and in_intune = 1 then 'Intune' else 'Co-Managed' end as primary_source,
  modified_date as last_reconciled_timestamp,
  (((select max(modified_date) from endpoint_dim)::date - modified_date::date))::int
    as days_since_pipeline_sync
from endpoint_dim
where (select max(modified_date) from endpoint_dim)::date - modified_date::date > 7"""

KPI_SUMMARY = f"{kpi_select()} from {view()}"
KPI_BY_SLICE = f"{kpi_select('os_family')} from {view()} group by os_family"

_SLICES = {
    "'os_family' as slice, os_family, null as hardware_manufacturer": "group by os_family",
    "'hardware_manufacturer' as slice, null as os_family, hardware_manufacturer": "group by hardware_manufacturer",
    "'both' as slice, os_family, hardware_manufacturer": "group by os_family, hardware_manufacturer",
    "'total' as slice, null as os_family, null as hardware_manufacturer": "",
}
KPI_CUBE = " union all ".join(f"({kpi_select(c)} from {view()} {by})" for c, by in _SLICES.items())

_TABLE_RULES = {
    **{f"null_{c}": f"{c} is null" for c in REQUIRED_COLUMNS},
    **{f"repeated_{c}": f"{c} in (select {c} from endpoint_dim group by {c} having count(*) > 1)"
       for c in UNIQUE_COLUMNS},
    **{f"width_{c}": f"length({c}) > {w}" for c, w in DIMENSION_WIDTHS},
}
VALIDATE_DIMENSION = " union all ".join(
    f"select '{rule}' as rule, count(*) filter (where {broken})::bigint as n_rows from endpoint_dim"
    for rule, broken in _TABLE_RULES.items()
)

COMPLIANCE_EXCEPTIONS = f"""select ssot_device_key, ssot_serial_number, ssot_hostname,
  primary_user_email, management_state, stored_compliance_status as compliance_status
from {view()} where stored_compliance_status is not null
  and lower(rtrim(stored_compliance_status, ' ')) <> 'compliant'"""

OWNERLESS_DEVICES = f"""select ssot_device_key, ssot_serial_number, ssot_hostname,
  management_state, last_sync_timestamp
from {view()} where identity_assignment_status = 'Unassigned Device'"""

USER_DEVICE_COUNTS = """select lower(trim(primary_user_email, ' ')) as user_key,
  count(*)::bigint as n_devices,
  count(*) filter (where in_intune = 1)::bigint as n_cloud,
  count(*) filter (where in_sccm = 1)::bigint as n_onprem
from endpoint_dim
where primary_user_email is not null and trim(primary_user_email, ' ') <> ''
group by 1"""

HOSTNAME_COLLISIONS = """select lower(trim(ssot_hostname, ' ')) as host_key, count(*)::bigint as n_devices,
  list_sort(list(ssot_serial_number)) as serials, list_sort(list(ssot_device_key)) as keys
from endpoint_dim group by 1 having count(*) >= 2"""

BASELINE_DRIFT = f"""with b as (select {STATE_LABEL} as s from endpoint_dim),
a as (select {STATE_LABEL} as s from {RECONCILED}),
bc as (select s, count(*) as n from b group by s),
ac as (select s, count(*) as n from a group by s)
select coalesce(bc.s, ac.s) as management_state, coalesce(bc.n, 0)::bigint as before_count,
  coalesce(ac.n, 0)::bigint as after_count, (coalesce(ac.n, 0) - coalesce(bc.n, 0))::bigint as change,
  coalesce({pct('bc.n', '(select count(*) from b)')}, 0.00::decimal(5,2)) as before_pct,
  coalesce({pct('ac.n', '(select count(*) from a)')}, 0.00::decimal(5,2)) as after_pct
from bc full outer join ac on bc.s = ac.s"""


OFFLINE_BASE = """with c as (select {key} as k, {host} as host, {os} as os, {usr} as usr
    from cloud_export where snapshot_date = {night}),
p as (select {key} as k, {phost} as host, {pos} as os, {pusr} as usr
    from onprem_export where snapshot_date = {night})
select p.k as ssot_serial_number, coalesce(c.host, p.host) as ssot_hostname,
  coalesce(c.os, p.os) as ssot_os_name, coalesce(c.usr, p.usr) as ssot_primary_user,
  1 as in_sccm, 1 as in_intune, 'Co-Managed' as match_status
from p join c on p.k = c.k
union all
select p.k, p.host, p.os, p.usr, 1, 0, 'SCCM-Only' from p
where p.k is null or p.k not in (select k from c where k is not null)
union all
select c.k, c.host, c.os, c.usr, 0, 1, 'Intune-Only' from c
where c.k is null or c.k not in (select k from p where k is not null)"""


def offline(nulls_match: bool) -> str:
    loose = NORMALIZE_SERIALS_LOOSE.split("upper(", 1)[1].rsplit(" as loose_key", 1)[0]
    key = "upper(" + loose.replace("raw_serial", "serial_number")
    if nulls_match:
        key = f"coalesce({key}, 'NAN')"
    return OFFLINE_BASE.format(
        key=key, night=NIGHT, host=tok("device_name"), os=tok("os"),
        usr=tok("primary_user_email"), phost=tok("name"), pos=tok("operating_system"),
        pusr=tok("primary_users"),
    )


OFFLINE_MATCH = offline(False)
OFFLINE_MATCH_NULLS_MATCH = offline(True)
OFFLINE_MATCH_COUNTS = f"""select match_status, count(*)::bigint as n_rows
from ({OFFLINE_MATCH}) group by match_status"""
EXPORT_OFFLINE_CSV = f"""select ssot_serial_number, ssot_hostname, ssot_os_name,
  ssot_primary_user, in_sccm::varchar as in_sccm, in_intune::varchar as in_intune, match_status
from ({OFFLINE_MATCH})"""

MISSING_VALUE_PROFILE = " union all ".join(
    [
        f"""select '{feed}' as feed, '{c}' as column_name, count(*)::bigint as n_rows,
  count(*) filter (where {c} is null)::bigint as n_null,
  count(*) filter (where list_contains({TOKENS}, {c}))::bigint as n_token,
  count(*) filter (where regexp_full_match({c}, ' +'))::bigint as n_space_only
from {feed}_export"""
        for feed in ("cloud", "onprem")
        for c in _TEXT[feed]
    ]
)

RESOURCE_ID_AUDIT = f"""select category, count(*)::bigint as n_rows,
  count(distinct resource_id)::bigint as n_values from (
  select resource_id, case when resource_id is null or list_contains({TOKENS}, resource_id) then 'missing'
    when regexp_full_match(resource_id, '[0-9]+') then 'integer'
    when regexp_full_match(resource_id, '[0-9]+\\.0') then 'integer_dot_zero'
    else 'other' end as category from onprem_export) group by category"""

EXACT_DUPLICATE_ROWS = """select 'cloud' as feed, source_file, row_in_file, any_value(snapshot_date) as snapshot_date,
  count(*)::bigint as copies from cloud_export group by source_file, row_in_file having count(*) >= 2
union all
select 'onprem', source_file, row_in_file, any_value(snapshot_date), count(*)::bigint
from onprem_export group by source_file, row_in_file having count(*) >= 2"""


def _fmt(x: str) -> str:
    return f"""case when {x} is null or list_contains({TOKENS}, {x}) then 'missing'
  when regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
       and try_strptime({x}, '%Y-%m-%d %H:%M:%S') is not null then 'iso'
  when regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}:\\d{{2}} (AM|PM)')
       and try_strptime({x}, '%m/%d/%Y %I:%M:%S %p') is not null then 'us'
  else 'other' end"""


RECENCY_FORMAT_AUDIT = f"""select 'cloud' as feed, snapshot_date, {_fmt('last_check_in')} as format,
  count(*)::bigint as n_rows from cloud_export group by all
union all
select 'onprem', snapshot_date, {_fmt('last_online_time')}, count(*)::bigint
from onprem_export group by all"""

_KEYED_RAW = f"""(select serial_number, {skey(tok('serial_number'))} as serial_key from (
  select serial_number from cloud_export union all select serial_number from onprem_export))"""

SERIAL_VARIANTS = f"""select serial_key, count(distinct serial_number)::bigint as n_spellings,
  list_sort(list(distinct serial_number)) as spellings, count(*)::bigint as n_rows
from {_KEYED_RAW} where serial_key is not null group by serial_key
having count(distinct serial_number) >= 2"""

PLACEHOLDER_SERIALS = f"""select serial_key, count(distinct {tok('device_id')})::bigint as n_devices,
  count(distinct lower(trim({tok('device_name')}, ' ')))::bigint as n_hosts, count(*)::bigint as n_rows
from (select *, {skey(tok('serial_number'))} as serial_key from cloud_export)
where serial_key is not null group by serial_key
having count(distinct {tok('device_id')}) >= 10"""

SNAPSHOT_FEED_SUMMARY = " union all ".join(
    f"""select '{feed}' as feed, snapshot_date, count(distinct source_file)::bigint as n_files,
  count(*)::bigint as n_rows,
  count(distinct (source_file, row_in_file))::bigint as n_distinct_rows,
  count(distinct (source_file, row_in_file)) filter (where {skey(tok('serial_number'))} is null)::bigint
    as n_blank_keys,
  count(distinct {skey(tok('serial_number'))})::bigint as n_keys,
  min(landed_at) as first_landed, max(landed_at) as last_landed
from {feed}_export group by snapshot_date"""
    for feed in ("cloud", "onprem")
)

APPROX_DISTINCT_DEVICES = " union all ".join(
    f"""select '{feed}' as feed, snapshot_date,
  count(distinct {skey(tok('serial_number'))})::double as approx_keys
from {feed}_export group by snapshot_date"""
    for feed in ("cloud", "onprem")
)

LATE_FILES = """with f as (
  select 'cloud' as feed, source_file, any_value(snapshot_date) as snapshot_date,
    any_value(landed_at) as landed_at from cloud_export group by source_file
  union all
  select 'onprem', source_file, any_value(snapshot_date), any_value(landed_at)
  from onprem_export group by source_file)
select a.feed, a.source_file, a.snapshot_date, a.landed_at, count(*)::bigint as overtaken_by
from f a join f b on a.feed = b.feed and b.snapshot_date > a.snapshot_date
  and b.landed_at < a.landed_at
group by all"""

CROSS_FEED_CONFLICTS = f"""with {winners('cloud', 'c')}, {winners('onprem', 'p')}
select c.serial_key, c.device_name as cloud_host, p.name as onprem_host,
  lower(trim(c.device_name, ' ')) <> lower(trim(split_part(p.name, '.', 1), ' ')) as hostname_differs,
  c.primary_user_email as cloud_user, p.primary_users as onprem_user,
  lower(trim(split_part(c.primary_user_email, '@', 1), ' ')) <>
  lower(trim(split_part(case when strpos(p.primary_users, '\\') > 0
      then substr(p.primary_users, strpos(p.primary_users, '\\') + 1)
      else p.primary_users end, ',', 1), ' ')) as user_differs
from c join p on c.serial_key = p.serial_key"""

MULTI_USER_DEVICES = f"""with {winners('onprem', 'p')}
select serial_key, len(users)::int as n_users, users from (
  select serial_key, list_filter(list_transform(string_split(primary_users, ','),
      lambda x: trim(x, ' ')), lambda x: x <> '') as users
  from p where primary_users like '%,%')"""

KEY_EXPORT_ROWS = f"""with r as (
  select distinct 'cloud' as feed, source_file, row_in_file,
    {skey(tok('serial_number'))} as serial_key from cloud_export
  union all
  select distinct 'onprem', source_file, row_in_file, {skey(tok('serial_number'))}
  from onprem_export)
select r.feed, r.source_file, r.row_in_file, r.serial_key, d.ssot_device_key
from r left join endpoint_dim d on d.ssot_serial_number = r.serial_key"""

TEXT_ORDER_FLIPS = f"""with {winners('cloud', 't')}, {winners('cloud', 'q', by='parsed')}
select t.serial_key, t.source_file as text_file, t.row_in_file as text_row,
  q.source_file as parsed_file, q.row_in_file as parsed_row
from t join q on t.serial_key = q.serial_key
where t.source_file <> q.source_file or t.row_in_file <> q.row_in_file"""

CHECKIN_STALENESS = f"""with {winners('cloud', 'q', by='parsed')}
select serial_key, recency_time, ({NIGHT} - recency_time::date)::int as age_days from q
where recency_time is null or {NIGHT} - recency_time::date > 14"""



def _unpivot(feed: str, alias: str) -> str:
    from fleetrecon.spec import FEED_SPECS

    items = ", ".join(
        f"{{'h': '{h}', 'v': {alias}.{c}::varchar}}" for h, c in FEED_SPECS[feed].headers
    )
    return f"select serial_key, '{feed}' as sys, unnest([{items}]) as e from {alias}"


_MAPPED_TARGETS = (
    "ssot_hostname", "azure_ad_device_id", "sccm_resource_id", "hardware_manufacturer",
    "hardware_model", "os_family", "os_build_version", "primary_user_email",
)
RECONCILE_BY_MAPPING = f"""with {winners('cloud', 'c')}, {winners('onprem', 'p')},
vals as ({_unpivot('cloud', 'c')} union all {_unpivot('onprem', 'p')}),
m as (select * from field_mapping
      where target_column is not null and target_column <> 'ssot_serial_number'),
picked as (
  select v.serial_key, m.target_column,
    arg_min(v.e.v, (coalesce(m.priority, 1073741824), m.source_system, m.source_column))
      filter (where v.e.v is not null) as val
  from vals v join m on m.source_system = v.sys and m.source_column = v.e.h
  group by all),
k as (select serial_key from c union select serial_key from p),
wide as (
  select k.serial_key,
    {', '.join(f"max(val) filter (where target_column = '{t}') as {t}" for t in _MAPPED_TARGETS)},
    max(val) filter (where target_column = 'compliance_status') as compliance_status
  from k left join picked using (serial_key) group by k.serial_key)
select w.serial_key as ssot_serial_number, w.ssot_hostname, w.azure_ad_device_id,
  w.sccm_resource_id::integer as sccm_resource_id, w.hardware_manufacturer, w.hardware_model,
  w.os_family, w.os_build_version, w.primary_user_email,
  case when p.serial_key is not null then 1 else 0 end as in_sccm,
  case when c.serial_key is not null then 1 else 0 end as in_intune,
  w.compliance_status
from wide w left join c on w.serial_key = c.serial_key left join p on w.serial_key = p.serial_key
"""

DIMENSION_CHANGES = f"""with s as {PASSING},
j as (select d.ssot_serial_number, d.ssot_device_key, unnest([
  {', '.join(f"{{'c': '{a}', 'o': d.{a}::varchar, 'n': s.{a}::varchar}}" for a in _ATTRS)}
  ]) as e from endpoint_dim d join s on d.ssot_serial_number = s.ssot_serial_number)
select ssot_serial_number, ssot_device_key, e.c as column_name, e.o as old_value,
  e.n as new_value from j where e.o is distinct from e.n"""

LOAD_STAGING = f"""select 'cloud' as feed, {NIGHT} as snapshot_date,
  case when count(*) > 0 then 'loaded' else 'skipped' end as status, count(*)::bigint as rows_loaded
from cloud_export where snapshot_date = {NIGHT}
union all
select 'onprem', {NIGHT}, case when count(*) > 0 then 'loaded' else 'skipped' end,
  count(*)::bigint from onprem_export where snapshot_date = {NIGHT}"""


# --- every night ---------------------------------------------------------------------------


def winners_all(feed: str, name: str) -> str:
    """CTEs ``{name}_k`` and ``{name}`` like :func:`winners`, for every night at once: each
    night's staging is the feed's rows of that night, or of its latest earlier night."""
    rec = _RECENCY[feed]
    return f"""{name}_map as (
  select n.snapshot_date, (select max(x.snapshot_date) from {feed}_export x
                           where x.snapshot_date <= n.snapshot_date) as eff
  from {NIGHTS} n
), {name}_rows as (
  select distinct m.snapshot_date, e.source_file, e.row_in_file, e.landed_at, {staged_cols(feed)}
  from {feed}_export e join {name}_map m on e.snapshot_date = m.eff
), {name}_k as (
  select *, row_number() over (partition by snapshot_date, serial_key order by
           ({rec} is not null) desc, {rec} desc, landed_at desc, source_file desc,
           row_in_file desc) as rn
  from (select *, {skey('serial_number')} as serial_key from {name}_rows)
  where serial_key is not null
), {name} as (select * from {name}_k where rn = 1)"""


UNIFIED_ALL = f"""with {winners_all('cloud', 'c')}, {winners_all('onprem', 'p')}
select coalesce(c.snapshot_date, p.snapshot_date) as snapshot_date,
  coalesce(c.serial_key, p.serial_key) as ssot_serial_number,
  coalesce(c.device_name, p.name) as ssot_hostname,
  c.azure_ad_device_id, p.resource_id as sccm_resource_id,
  c.manufacturer as hardware_manufacturer, c.model as hardware_model,
  coalesce(c.os, p.operating_system) as os_family,
  coalesce(c.os_version, p.operating_system_build) as os_build_version,
  coalesce(c.primary_user_email, p.primary_users) as primary_user_email,
  case when p.serial_key is not null then 1 else 0 end as in_sccm,
  case when c.serial_key is not null then 1 else 0 end as in_intune,
  c.compliance as compliance_status
from c full outer join p on c.snapshot_date = p.snapshot_date and c.serial_key = p.serial_key"""

def own_winners(feed: str, columns: str = "") -> str:
    """The winning row of every serial on each night for which the feed has rows."""
    rec = _RECENCY[feed]
    return f"""(select snapshot_date, '{feed}' as feed, serial_key, source_file, row_in_file{columns} from (
  select *, {skey('serial_number')} as serial_key from (
    select distinct snapshot_date, source_file, row_in_file, landed_at, {staged_cols(feed)} from {feed}_export))
where serial_key is not null
qualify row_number() over (partition by snapshot_date, serial_key order by ({rec} is not null) desc,
  {rec} desc, landed_at desc, source_file desc, row_in_file desc) = 1)"""


STREAM_LATEST_PER_SERIAL = f"select * from {own_winners('cloud')} union all select * from {own_winners('onprem')}"

COMPLIANCE_EPISODES = f"""with n as (
  select snapshot_date, row_number() over (order by snapshot_date) as i, count(*) over () as last
  from (select distinct snapshot_date from cloud_export)
), w as (
  select serial_key, n.*, compliance,
    coalesce(lower(rtrim(compliance, ' ')) <> 'compliant', false) as fails
  from {own_winners('cloud', ', compliance')} join n using (snapshot_date)
), r as (
  select *, i - row_number() over (partition by serial_key order by i) as run from w where fails
), e as (
  select serial_key, min(snapshot_date) as first_night, max(snapshot_date) as last_night,
    count(*)::int as n_nights, max(i) as i, any_value(last) as last
  from r group by serial_key, run)
select e.serial_key, first_night, last_night, n_nights, case when e.i = e.last then 'ongoing'
  when w.serial_key is null then 'absent' when w.compliance is null then 'unknown' else 'compliant' end as ended_by
from e left join w on w.serial_key = e.serial_key and w.i = e.i + 1"""

VIEW_STATE = """case when in_sccm = 1 and in_intune = 1 then 'Co-Managed (Both)'
  when in_sccm = 1 and in_intune = 0 then 'SCCM-Only (Legacy)'
  when in_sccm = 0 and in_intune = 1 then 'Intune-Only (Cloud)' else 'Orphaned/Stale' end"""

FLEET_STATE_HISTORY = f"""select snapshot_date, {VIEW_STATE} as management_state,
  count(*)::bigint as device_count
from ({UNIFIED_ALL}) group by all"""

QUARANTINE_HISTORY = f"""with v as (
  select snapshot_date, ssot_serial_number, rule from (
    select snapshot_date, ssot_serial_number, unnest([{', '.join(_VIOLATION_CHECKS)}]) as rule
    from ({UNIFIED_ALL})) where rule is not null)
select snapshot_date, ssot_serial_number, rule,
  count(*) over (partition by ssot_serial_number, rule)::bigint as nights_failing
from v"""

_PAIRS = f"""(select snapshot_date, lag(snapshot_date) over (order by snapshot_date) as prev_night
  from {NIGHTS})"""

MIGRATION_TRANSITIONS = f"""with u as (select snapshot_date, ssot_serial_number, {VIEW_STATE} as st
                 from ({UNIFIED_ALL})),
pairs as (select * from {_PAIRS} where prev_night is not null),
b as (select pairs.snapshot_date, u.ssot_serial_number, u.st
      from pairs join u on u.snapshot_date = pairs.prev_night),
a as (select u.snapshot_date, u.ssot_serial_number, u.st
      from u join pairs on u.snapshot_date = pairs.snapshot_date)
select coalesce(a.snapshot_date, b.snapshot_date) as snapshot_date,
  coalesce(b.st, 'Absent') as state_before, coalesce(a.st, 'Absent') as state_after,
  count(*)::bigint as n_devices
from b full outer join a on a.snapshot_date = b.snapshot_date
  and a.ssot_serial_number = b.ssot_serial_number
group by all"""

DEVICE_CHURN = " union all ".join(
    f"""select * from (with {winners_all(feed, 'w')},
keys as (select distinct snapshot_date, serial_key from w),
pairs as (select * from {_PAIRS} where prev_night is not null),
cur as (select keys.* from keys join pairs using (snapshot_date)),
prev as (select pairs.snapshot_date, keys.serial_key from pairs
         join keys on keys.snapshot_date = pairs.prev_night),
j as (select coalesce(cur.snapshot_date, prev.snapshot_date) as snapshot_date,
        cur.serial_key is not null as on_d, prev.serial_key is not null as on_p
      from cur full outer join prev on cur.snapshot_date = prev.snapshot_date
        and cur.serial_key = prev.serial_key)
select '{feed}' as feed, pairs.snapshot_date,
  coalesce(count(*) filter (where on_d and not on_p), 0)::bigint as added,
  coalesce(count(*) filter (where on_p and not on_d), 0)::bigint as removed,
  coalesce(count(*) filter (where on_p and on_d), 0)::bigint as kept
from pairs left join j on j.snapshot_date = pairs.snapshot_date
group by pairs.snapshot_date)"""
    for feed in ("cloud", "onprem")
)

OWNER_CHANGES = f"""with {winners_all('cloud', 'w')},
pairs as (select * from {_PAIRS} where prev_night is not null)
select cur.serial_key, cur.snapshot_date, prev.primary_user_email as previous_user,
  cur.primary_user_email as new_user
from w cur join pairs on cur.snapshot_date = pairs.snapshot_date
join w prev on prev.snapshot_date = pairs.prev_night and prev.serial_key = cur.serial_key
where lower(trim(prev.primary_user_email, ' ')) is distinct from lower(trim(cur.primary_user_email, ' '))"""

DISCOVER_EXPORTS = """select path, case when suffix(path, '.csv') then 'csv' else 'xlsx' end as format
from landing_files where suffix(path, '.csv') or suffix(path, '.xlsx')"""

FEED_LANDING_LAG = f"""with lf as ({LATE_FILES}),
f as (
  select 'cloud' as feed, source_file, any_value(snapshot_date) as snapshot_date,
    any_value(landed_at) as landed_at from cloud_export group by source_file
  union all
  select 'onprem', source_file, any_value(snapshot_date), any_value(landed_at)
  from onprem_export group by source_file)
select f.feed, f.snapshot_date, count(*)::bigint as n_files,
  min(epoch(f.landed_at - (f.snapshot_date + interval 1 day)) / 3600.0) as first_lag_hours,
  max(epoch(f.landed_at - (f.snapshot_date + interval 1 day)) / 3600.0) as last_lag_hours,
  bool_or(lf.source_file is not null) as overtaken
from f left join lf on lf.feed = f.feed and lf.source_file = f.source_file
group by f.feed, f.snapshot_date"""

DEVICE_LIFECYCLE = f"""with u as ({UNIFIED_ALL})
select ssot_serial_number, min(snapshot_date) as first_night, max(snapshot_date) as last_night,
  count(*)::bigint as nights_present,
  count(*) filter (where in_intune = 1)::bigint as nights_cloud,
  count(*) filter (where in_sccm = 1)::bigint as nights_onprem,
  coalesce(max(case when snapshot_date = {NIGHT} then {VIEW_STATE} end), 'Absent') as latest_state
from u group by ssot_serial_number"""


_HOSTS = {"cloud": "device_name", "onprem": "name"}
_UNUSABLE = f"(serial_key is null or serial_key in (select serial_key from ({PLACEHOLDER_SERIALS})))"


def _by_host(feed: str) -> str:
    """The latest row per host key among the night's rows with an unusable serial."""
    rec = _RECENCY[feed]
    return f"""(select * from {feed}_rows where {_UNUSABLE} and host <> ''
  qualify row_number() over (partition by host order by ({rec} is not null) desc, {rec} desc,
    landed_at desc, source_file desc, row_in_file desc) = 1)"""


FULL_FLEET_INVENTORY = "with " + ", ".join(
    f"""{feed}_rows as (select *, split_part(lower(trim({host}, ' ')), '.', 1) as host,
  {skey('serial_number')} as serial_key
  from (select distinct source_file, row_in_file, landed_at, {staged_cols(feed)} from {night_rows(feed)}))"""
    for feed, host in _HOSTS.items()
) + f""", known as (
  select host from cloud_rows where not {_UNUSABLE} and host is not null
  union select host from onprem_rows where not {_UNUSABLE} and host is not null)
select 'serial' as identified_by, ssot_serial_number as machine_id, * from ({UNIFIED})
where ssot_serial_number not in (select serial_key from ({PLACEHOLDER_SERIALS}))
union all
select 'hostname', coalesce(c.host, p.host), null, coalesce(c.device_name, p.name), c.azure_ad_device_id,
  p.resource_id, c.manufacturer, c.model, coalesce(c.os, p.operating_system),
  coalesce(c.os_version, p.operating_system_build), coalesce(c.primary_user_email, p.primary_users),
  (p.host is not null)::int, (c.host is not null)::int, c.compliance
from {_by_host('cloud')} c full outer join {_by_host('onprem')} p on c.host = p.host
where coalesce(c.host, p.host) not in (select host from known)"""


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job whose result plain SQL states."""
    names = [
        "stage_cloud_export", "stage_onprem_export", "load_staging", "normalize_serials",
        "normalize_serials_loose", "latest_per_serial", "latest_per_serial_parsed",
        "duplicate_ranking", "blank_key_rejects", "unified_staging", "constraint_violations",
        "assign_surrogate_keys", "upsert_dimension", "reconcile_endpoints", "reporting_view",
        "state_audit", "gap_audit", "stale_audit", "kpi_summary", "kpi_by_slice",
        "compliance_exceptions", "ownerless_devices", "user_device_counts",
        "hostname_collisions", "baseline_drift", "offline_match", "offline_match_nulls_match",
        "offline_match_counts", "export_offline_csv", "missing_value_profile",
        "resource_id_audit", "exact_duplicate_rows", "recency_format_audit", "serial_variants",
        "placeholder_serials", "snapshot_feed_summary", "late_files",
        "cross_feed_conflicts", "multi_user_devices", "key_export_rows", "text_order_flips",
        "checkin_staleness", "reconcile_by_mapping", "dimension_changes",
        "fleet_state_history", "quarantine_history", "migration_transitions", "device_churn",
        "kpi_cube", "validate_dimension", "stream_latest_per_serial", "compliance_episodes",
        "full_fleet_inventory", "owner_changes", "discover_exports", "feed_landing_lag", "device_lifecycle",
    ]
    return {n: globals()[n.upper()] for n in names}
