-- uses: server_change_log
SELECT instance_id, run_id,
       row_number() OVER (
           PARTITION BY instance_id
           ORDER BY run_id, permission_change, lower(rtrim(login_name, ' ')) NULLS FIRST,
                    lower(rtrim(permission_name, ' ')),
                    lower(rtrim(login_type, ' ')), is_disabled NULLS FIRST, lower(rtrim(permission_type, ' ')),
                    create_date, modify_date
       ) AS id,
       '<td align=left>' || permission_change
       || '</td><td align=center>' || strftime(discover_change_date, '%Y-%m-%d %H:%M:%S')
       || '</td><td align=right>'
       || coalesce(login_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=center>'
       || coalesce(login_type, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=center>' || if(is_disabled, '1', '0')
       || '</td><td align=left>'
       || coalesce(permission_name, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=left>'
       || coalesce(permission_type, 'n/a').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
       || '</td><td align=center>' || strftime(create_date, '%Y-%m-%d %H:%M:%S')
       || '</td><td align=center>' || strftime(modify_date, '%Y-%m-%d %H:%M:%S') || '</td>' AS cells
FROM server_change_log
