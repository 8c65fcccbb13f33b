"""DuckDB SQL for the section links job. The other page jobs need XML or HTML parsing, which SQL cannot do."""

FILING_SECTION_LINKS = r"""
WITH heads AS (
    SELECT url, regexp_extract(page_text, '(?is)<head(?:\s[^>]*)?>(.*?)(?:</head\s*>|$)', 1) AS head
    FROM fetched_pages WHERE page_kind = 'main'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1),
sections AS (
    SELECT *, list_filter(['연결재무제표', '연 결 재 무 제 표', '재무제표', '재 무 제 표'],
                          lambda title: contains(head, title || '",'))[1] AS section_marker
    FROM heads),
calls AS (
    SELECT *, split_part(split_part(head, section_marker || '",', 2), 'cnt++', 1) AS entry,
           list_transform(string_split(regexp_extract(entry, 'viewDoc\(([^)]*)\)', 1), ', '),
                          lambda quoted: quoted[2:-2]) AS given
    FROM sections)
SELECT url,
       CASE WHEN section_marker IS NULL THEN 'no_section' WHEN len(given) < 5 THEN 'no_link' ELSE 'ok' END AS status,
       section_marker,
       'http://filings.example/report/viewer.do?rcpNo=' || given[1] || '&dcmNo=' || given[2] || '&eleId='
           || given[3] || '&offset=' || given[4] || '&length=' || given[5] || '&dtd=dart3.xsd' AS viewer_url
FROM calls"""
