-- anonymous_event_attribution: DuckDB reference over the raw tables registered as views.
with e as (select distinct event_id, anonymous_id, timestamp from track_events where user_id is null and anonymous_id is not null),
c as (select distinct call_id, user_id, anonymous_id, identified_at from identify_calls),
m as (select e.*, c.user_id, c.identified_at, row_number() over (partition by e.event_id order by c.identified_at > e.timestamp,
             abs(epoch_us(e.timestamp) - epoch_us(c.identified_at)), c.call_id) as rn
      from e left join c on c.anonymous_id = e.anonymous_id and e.timestamp is not null)
select event_id, anonymous_id, timestamp,
       case when identified_at is null then 'unknown' when identified_at <= timestamp then 'logged_in' else 'before_login' end as attribution,
       user_id as attributed_user_id, identified_at
from m where rn = 1
